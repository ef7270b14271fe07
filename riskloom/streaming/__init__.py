"""Structured Streaming jobs with the same interface as the batch jobs."""
