-- Every cell of every list by record and column. The header is record 0.
WITH split AS (
    SELECT file_path,
           regexp_extract_all(regexp_replace(body, '^[\r\n]*\x{FEFF}', '') || chr(10),
                              '(?:"(?:[^"]|"")*")?[^,\r\n]*[,\r\n]') AS tokens
    FROM list_paths
), listed AS (
    SELECT file_path, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token FROM split
), lined AS (
    SELECT *, count(*) FILTER (right(token, 1) <> ',') OVER earlier AS line_no
    FROM listed
    WINDOW earlier AS (PARTITION BY file_path ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), filled AS (
    SELECT *, left(token, -1) AS raw FROM lined
    QUALIFY sum(length(token)) OVER (PARTITION BY file_path, line_no) > 1
)
SELECT file_path,
       dense_rank() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_path, line_no ORDER BY token_no) AS column_no,
       nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS cell
FROM filled
