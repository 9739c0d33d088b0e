SELECT TIMESTAMP '2025-11-03 12:00:00' AS as_of
