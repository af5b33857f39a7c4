WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        nullif(max(page_id) FILTER (strlen(html) >= 1000) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM payloads
