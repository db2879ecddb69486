-- Latest successful fetch with content per source and base name, with all fetch counts.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS doc_name FROM raw_docs
),
best AS (
    SELECT source, doc_name,
           arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
           arg_max(file_path, (fetched_at, fetch_id)) AS file_path,
           arg_max(CAST(octet_length(content) AS BIGINT), (fetched_at, fetch_id)) AS n_bytes
    FROM named
    WHERE http_status = 200 AND content IS NOT NULL
    GROUP BY source, doc_name
)
SELECT b.source, b.doc_name, b.fetch_id, b.file_path, b.n_bytes,
       (SELECT CAST(count(*) AS BIGINT) FROM named n WHERE n.source = b.source AND n.doc_name = b.doc_name) AS n_fetches
FROM best b
