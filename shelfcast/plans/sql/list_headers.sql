-- The header of every list by column. Of two equal headers only the first has a name.
SELECT file_path, column_no,
       CASE WHEN row_number() OVER (PARTITION BY file_path, lower(cell) ORDER BY column_no) = 1
            THEN coalesce(lower(cell), '') END AS column_name
FROM list_tokens
WHERE record_no = 0
