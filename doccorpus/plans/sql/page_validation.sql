-- Every archived listing response classified as ok, no_value or not_json.
SELECT page_id, http_status,
       CASE WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(json_extract(body, '$.value')) = 'ARRAY', false) THEN 'ok'
            ELSE 'no_value' END AS status,
       CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                 AND coalesce(json_type(json_extract(body, '$.value')) = 'ARRAY', false)
            THEN CAST(json_array_length(body, '$.value') AS INTEGER) END AS n_records
FROM odata_pages
