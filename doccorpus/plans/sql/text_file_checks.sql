-- Empty, blank, stray, BOM-led, CR-holding and mark-holding files per source.
SELECT source,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(*) FILTER (WHERE content = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE content <> '' AND NOT regexp_matches(content, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE NOT suffix(file_name, '.txt')) AS BIGINT) AS n_stray,
       CAST(count(*) FILTER (WHERE starts_with(content, chr(65279))) AS BIGINT) AS n_bom,
       CAST(count(*) FILTER (WHERE contains(content, chr(13))) AS BIGINT) AS n_with_cr,
       CAST(count(*) FILTER (WHERE contains(content, chr(7))) AS BIGINT) AS n_with_mark
FROM text_files
GROUP BY source
