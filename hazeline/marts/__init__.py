"""The analytics layer: three staging views and eight marts, with full rebuild and incremental refresh."""
