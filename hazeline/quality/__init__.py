"""Data quality: declarative tests, constraint checks, freshness, gaps and lineage audits."""
