-- read_terminals_xlsx: expected rows, computed in DuckDB SQL over the delivered tables.
WITH terminal_rows AS (
  SELECT source_file, row_no,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date,
    CASE WHEN trim(terminal_id) <> '' THEN terminal_id END AS terminal_id,
    CASE WHEN trim(terminal_type) <> '' THEN terminal_type END AS terminal_type,
    CASE WHEN trim(terminal_city) <> '' THEN terminal_city END AS terminal_city,
    CASE WHEN trim(terminal_address) <> '' THEN terminal_address END AS terminal_address
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM terminal_files)
)
SELECT * FROM terminal_rows
