-- Distinct document names with extracted text per source: one trailing ".txt" removed.
SELECT source,
       CASE WHEN suffix(file_name, '.txt') THEN left(file_name, length(file_name) - 4) ELSE file_name END AS doc_name,
       CAST(count(*) AS BIGINT) AS n_files
FROM text_files
GROUP BY ALL
