"""Validate CSV records and load them into typed source tables."""
