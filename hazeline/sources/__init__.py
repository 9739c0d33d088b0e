"""Data sources and sinks: table definitions, the Parquet warehouse and the HTTP feeds."""
