"""Batch jobs. Each takes a session and a configuration (or just a data folder) and returns its result."""
