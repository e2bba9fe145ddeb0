"""Whole batch jobs: ingest, analytics, marts and the daily batch that runs them in order."""
