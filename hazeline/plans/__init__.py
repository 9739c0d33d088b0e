"""End-to-end jobs that chain ingestion, marts and data tests, for a scheduler to call."""
