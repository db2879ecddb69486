-- Skip-or-process decision of every listed record, first matching reason winning.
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
page_terms AS (
    SELECT page_id, coalesce(arg_min(path_term, pos) FILTER (WHERE path_term IS NOT NULL), -1) AS term
    FROM with_term
    GROUP BY page_id
),
final AS (
    SELECT w.page_id, CAST(w.pos AS INTEGER) AS pos, w.source,
           CAST(json_extract(rec, '$.Id') AS BIGINT) AS doc_id,
           fp AS file_path,
           regexp_extract(fp, '[^/]*$') AS doc_name,
           t.term,
           CASE WHEN lower(regexp_extract(fp, '[^.]*$')) LIKE '%aspx%' THEN 'aspx' ELSE lower(regexp_extract(fp, '[^.]*$')) END AS file_format
    FROM with_term w JOIN page_terms t USING (page_id)
),
done AS (
    SELECT DISTINCT source, CASE WHEN suffix(file_name, '.txt') THEN left(file_name, length(file_name) - 4) ELSE file_name END AS doc_name
    FROM text_files
),
blocked AS (SELECT DISTINCT doc_name FROM quarantine_log),
early AS (
    SELECT f.*,
           CASE WHEN f.file_path IS NULL THEN 'error'
                WHEN d.doc_name IS NOT NULL THEN 'done'
                WHEN regexp_extract(f.file_path, '[^.]*$') NOT IN ('doc', 'DOC', 'docx', 'DOCX') THEN 'not_word'
                WHEN b.doc_name IS NOT NULL THEN 'corrupt' END AS early
    FROM final f
    LEFT JOIN done d ON d.source = f.source AND d.doc_name = f.doc_name
    LEFT JOIN blocked b ON b.doc_name = f.doc_name
)
SELECT page_id, pos, source, doc_name,
       coalesce(early, CASE WHEN row_number() OVER (PARTITION BY source, doc_name, early IS NULL ORDER BY page_id, pos) = 1
                            THEN 'process' ELSE 'duplicate' END) AS decision
FROM early
