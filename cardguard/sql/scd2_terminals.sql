-- scd2_terminals: expected rows, computed in DuckDB SQL over the delivered tables.
WITH terminal_rows AS (
  SELECT source_file, row_no,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date,
    CASE WHEN trim(terminal_id) <> '' THEN terminal_id END AS terminal_id,
    CASE WHEN trim(terminal_type) <> '' THEN terminal_type END AS terminal_type,
    CASE WHEN trim(terminal_city) <> '' THEN terminal_city END AS terminal_city,
    CASE WHEN trim(terminal_address) <> '' THEN terminal_address END AS terminal_address
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM terminal_files)
),
terminal_staged AS (
  SELECT DISTINCT delivery_date AS snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address
  FROM terminal_rows
),
terminal_s2 AS (SELECT DISTINCT snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_staged),
terminal_days AS (SELECT DISTINCT snapshot_date FROM terminal_s2),
terminal_keys AS (SELECT terminal_id, min(snapshot_date) AS first_date FROM terminal_s2 GROUP BY terminal_id),
terminal_grid AS (
  SELECT g.terminal_id, g.snapshot_date, s.snapshot_date IS NOT NULL AS present, s.terminal_type, s.terminal_city, s.terminal_address
  FROM (SELECT k.terminal_id, d.snapshot_date FROM terminal_keys k JOIN terminal_days d ON d.snapshot_date >= k.first_date) g
  LEFT JOIN terminal_s2 s ON s.terminal_id = g.terminal_id AND s.snapshot_date = g.snapshot_date
),
terminal_lagged AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(terminal_type) OVER w AS prev_terminal_type, lag(terminal_city) OVER w AS prev_terminal_city, lag(terminal_address) OVER w AS prev_terminal_address
  FROM terminal_grid WINDOW w AS (PARTITION BY terminal_id ORDER BY snapshot_date)
),
terminal_starts AS (
  SELECT terminal_id, CASE WHEN present THEN terminal_type ELSE prev_terminal_type END AS terminal_type, CASE WHEN present THEN terminal_city ELSE prev_terminal_city END AS terminal_city, CASE WHEN present THEN terminal_address ELSE prev_terminal_address END AS terminal_address,
    CASE WHEN present THEN 0 ELSE 1 END AS deleted_flg,
    CASE WHEN prev_present IS NULL THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(snapshot_date AS TIMESTAMP) END AS effective_from,
    snapshot_date AS created_on
  FROM terminal_lagged
  WHERE prev_present IS NULL
     OR (present AND NOT prev_present)
     OR (NOT present AND prev_present)
     OR (present AND prev_present AND (terminal_type IS DISTINCT FROM prev_terminal_type OR terminal_city IS DISTINCT FROM prev_terminal_city OR terminal_address IS DISTINCT FROM prev_terminal_address))
),
terminal_hist AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, CAST(deleted_flg AS INTEGER) AS deleted_flg, effective_from,
    coalesce(lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from) - INTERVAL 1 SECOND,
             TIMESTAMP '2999-12-31 23:59:59') AS effective_to, created_on
  FROM terminal_starts
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, deleted_flg, effective_from, effective_to FROM terminal_hist
