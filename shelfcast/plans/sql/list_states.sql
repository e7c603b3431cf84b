-- Every list with its number of columns and whether it has the required ones.
SELECT file_path, source, origin, count(column_no) AS width,
       CASE WHEN count(column_no) = 0 THEN 'empty'
            WHEN list_has_all(list(column_name), required) THEN 'ok'
            ELSE 'missing_columns' END AS state
FROM list_paths
LEFT JOIN list_headers USING (file_path)
GROUP BY file_path, source, origin, required
