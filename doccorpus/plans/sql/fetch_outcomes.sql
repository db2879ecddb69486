-- Transport result of every fetch attempt.
SELECT fetch_id, source, regexp_extract(file_path, '[^/]*$') AS doc_name,
       CASE WHEN http_status IS NULL THEN 'raised'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty'
            ELSE 'ok' END AS result,
       CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM raw_docs
