"""Batch jobs and lookups. Each takes a SparkSession, storage locations and plain configuration values."""
