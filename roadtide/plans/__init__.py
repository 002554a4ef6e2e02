"""Pipeline stages for a study, defining operator dependencies and which results are persisted."""
