-- Plain and mark-as-space word counts per text file, with the words made only of cell marks.
SELECT file_id, source,
       CAST(len(regexp_extract_all(content, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS BIGINT) AS n_words,
       CAST(len(regexp_extract_all(content, '[^\x{07}\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS BIGINT) AS n_words_clean,
       CAST(len(list_filter(regexp_extract_all(content, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
                            lambda w: regexp_full_match(w, '\x{07}+'))) AS BIGINT) AS mark_words
FROM text_files
