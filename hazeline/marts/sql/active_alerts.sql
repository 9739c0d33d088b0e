WITH clock AS (${stored_clock})
SELECT * FROM (${alerts_in_force})
