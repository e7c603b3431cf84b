-- The filled cells outside the required columns.
SELECT list_rows.source, list_rows.origin, sku, column_name, cell
FROM list_cells
JOIN list_rows USING (file_path, record_no)
JOIN list_paths USING (file_path)
WHERE cell IS NOT NULL AND NOT list_contains(required, column_name)
