-- Every data cell of every list under its header, with its number if it is one.
SELECT file_path, record_no, column_name, cell,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS number
FROM list_tokens
LEFT JOIN list_headers USING (file_path, column_no)
WHERE record_no > 0
