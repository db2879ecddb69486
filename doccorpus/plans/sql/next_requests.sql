-- Request URL of the page after each valid listing page.
WITH valid AS (
    SELECT page_id, json_extract_string(body, '$."odata.nextLink"') AS link
    FROM odata_pages
    WHERE CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
               THEN coalesce(json_type(json_extract(body, '$.value')) = 'ARRAY', false)
               ELSE false END
)
SELECT page_id,
       CASE WHEN link IS NOT NULL
            THEN 'https://api.example.org/odata/Info.svc/' || split_part(link, '?', 1) || '?$format=json&$'
                 || substr(link, strpos(link, '?$') + 2) END AS next_url
FROM valid
