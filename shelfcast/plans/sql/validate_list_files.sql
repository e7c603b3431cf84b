-- The state and fault counts of every dropped file.
SELECT file_path, coalesce(state, 'ignored') AS state,
       count(record_no) AS data_rows,
       count(*) FILTER (cells <> width) AS ragged_rows,
       count(record_no) - count(sku) AS null_skus,
       CAST(coalesce(sum(bad_numbers), 0) AS BIGINT) AS bad_numbers
FROM list_files
LEFT JOIN list_states USING (file_path)
LEFT JOIN list_rows USING (file_path)
GROUP BY file_path, state
