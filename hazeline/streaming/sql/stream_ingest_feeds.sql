SELECT * FROM (${resume_ingestion})
