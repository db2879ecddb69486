-- Files, bytes, whole megabytes (halves to even) and words per source, configured sources always present.
WITH per_file AS (
    SELECT source, strlen(content) AS n_bytes,
           len(regexp_extract_all(content, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS n_words
    FROM text_files
),
sources AS (
    SELECT * FROM (VALUES ('DocBill'), ('DocPlenumSession'), ('DocCommitteeSession')) s(source)
    UNION
    SELECT DISTINCT source FROM text_files
),
totals AS (
    SELECT s.source,
           CAST(count(f.source) AS BIGINT) AS n_files,
           CAST(coalesce(sum(f.n_bytes), 0) AS BIGINT) AS n_bytes,
           CAST(coalesce(sum(f.n_words), 0) AS BIGINT) AS n_words
    FROM sources s LEFT JOIN per_file f USING (source)
    GROUP BY s.source
)
SELECT source, n_files, n_bytes, CAST(round_even(n_bytes / 1048576.0, 0) AS DOUBLE) AS volume_mb, n_words
FROM totals
