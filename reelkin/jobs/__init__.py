"""Batch jobs that ingest source files and maintain stored tables."""
