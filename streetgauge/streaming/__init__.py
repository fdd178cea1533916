"""Structured Streaming jobs. Each takes input and output locations and starts a query that resumes from checkpoint."""
