"""Native column expressions for scores, bands, timestamps, exact statistics and JSON payloads. No Python UDFs."""
