-- Distinct listed records per source, page-mode term and file format.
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
keyed AS (
    SELECT w.source, t.term,
           CASE WHEN lower(regexp_extract(fp, '[^.]*$')) LIKE '%aspx%' THEN 'aspx' ELSE lower(regexp_extract(fp, '[^.]*$')) END AS file_format,
           [json_extract_string(rec, '$.Id'), json_extract_string(rec, '$.BillId'),
            json_extract_string(rec, '$.PlenumSessionId'), json_extract_string(rec, '$.CommitteeSessionId'),
            json_extract_string(rec, '$.GroupTypeId'), json_extract_string(rec, '$.GroupTypeDesc'),
            json_extract_string(rec, '$.FormatId'), json_extract_string(rec, '$.FormatDesc'),
            fp, json_extract_string(rec, '$.LastUpdated'), json_extract_string(rec, '$.IsDeleted')] AS record_key
    FROM with_term w JOIN page_terms t USING (page_id)
    WHERE fp IS NOT NULL
)
SELECT source, term, file_format, CAST(count(DISTINCT record_key) AS BIGINT) AS n_docs
FROM keyed
GROUP BY source, term, file_format
