-- Bytes and words of every text file; words are runs outside the 29 white-space code points.
SELECT file_id, source, file_name,
       CAST(strlen(content) AS BIGINT) AS n_bytes,
       CAST(len(regexp_extract_all(content, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS BIGINT) AS n_words
FROM text_files
