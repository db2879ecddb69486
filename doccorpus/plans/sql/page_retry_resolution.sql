-- Attempts, bad responses and the first usable response per listing request.
WITH flagged AS (
    SELECT request_url, page_id, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                THEN coalesce(json_type(json_extract(body, '$.value')) = 'ARRAY', false)
                ELSE false END AS ok
    FROM odata_pages
    WHERE request_url IS NOT NULL
)
SELECT request_url,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS bad,
       min(page_id) FILTER (WHERE ok) AS first_ok_page_id,
       min(fetched_at) FILTER (WHERE ok) AS first_ok_at,
       bool_or(ok) AS resolved
FROM flagged
GROUP BY request_url
