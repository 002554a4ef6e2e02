"""Readers for raw inputs and writers for output tables."""
