-- Each page's payload, and the page that holds it when several share one of at least 1000 bytes.
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
held AS (
    SELECT *, if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS holder FROM payloads
)
SELECT
    page_id,
    strlen(html) AS payload_bytes,
    sha1(html) AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to,
    1::BIGINT AS n_requests,
    1::BIGINT AS n_metadata
FROM held
