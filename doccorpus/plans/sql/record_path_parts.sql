-- Every distinct listed file path split into base name, suffix, format and path term.
WITH pages AS (
    SELECT page_id, body
    FROM odata_pages
    WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
               THEN coalesce(json_type(json_extract(body, '$.value')) = 'ARRAY', false)
               ELSE false END
),
records AS (
    SELECT page_id,
           split_part(json_extract_string(body, '$."odata.metadata"'), '$metadata#', 2) AS source,
           unnest(json_extract(body, '$.value[*]')) AS rec,
           unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS pos
    FROM pages
),
termed AS (
    SELECT *,
           json_extract_string(rec, '$.FilePath') AS fp,
           CASE WHEN strpos(json_extract_string(rec, '$.FilePath'), 'https://files.example.org//') > 0
                THEN split_part(substr(json_extract_string(rec, '$.FilePath'),
                                       strpos(json_extract_string(rec, '$.FilePath'), 'https://files.example.org//') + 27), '/', 1)
           END AS seg
    FROM records
),
with_term AS (
    SELECT *,
           CASE WHEN regexp_full_match(seg, '[0-9]+') AND TRY_CAST(seg AS HUGEINT) < 50 THEN CAST(seg AS INTEGER) END AS path_term
    FROM termed
),
paths AS (
    SELECT DISTINCT fp AS file_path, path_term FROM with_term WHERE fp IS NOT NULL
)
SELECT file_path,
       regexp_extract(file_path, '[^/]*$') AS doc_name,
       regexp_extract(file_path, '[^.]*$') AS suffix,
       CASE WHEN lower(regexp_extract(file_path, '[^.]*$')) LIKE '%aspx%' THEN 'aspx' ELSE lower(regexp_extract(file_path, '[^.]*$')) END AS file_format,
       path_term,
       regexp_extract(file_path, '[^.]*$') IN ('doc', 'DOC', 'docx', 'DOCX') AS is_word
FROM paths
