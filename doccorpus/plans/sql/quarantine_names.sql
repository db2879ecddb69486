-- Distinct quarantined names with their entry counts.
SELECT doc_name, CAST(count(*) AS BIGINT) AS n_entries FROM quarantine_log GROUP BY doc_name
