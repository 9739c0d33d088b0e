SELECT *
FROM (${served_calls})
SEMI JOIN (SELECT * FROM (${ingest_all_feeds}) WHERE outcome = 'loaded') USING (run_id, source)
WHERE NOT is_bad
