SELECT TIMESTAMP '2025-11-01 12:00:00' AS as_of
