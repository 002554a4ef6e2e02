"""Column functions and their supporting array utilities."""
