-- scd2_accounts: expected rows, computed in DuckDB SQL over the delivered tables.
WITH account_staged AS (
  SELECT DISTINCT snapshot_date, account AS account_num, valid_to AS valid_to, client AS client, create_dt, update_dt FROM account_snapshots
),
account_s2 AS (SELECT DISTINCT snapshot_date, account_num, valid_to, client FROM account_staged),
account_days AS (SELECT DISTINCT snapshot_date FROM account_s2),
account_keys AS (SELECT account_num, min(snapshot_date) AS first_date FROM account_s2 GROUP BY account_num),
account_grid AS (
  SELECT g.account_num, g.snapshot_date, s.snapshot_date IS NOT NULL AS present, s.valid_to, s.client
  FROM (SELECT k.account_num, d.snapshot_date FROM account_keys k JOIN account_days d ON d.snapshot_date >= k.first_date) g
  LEFT JOIN account_s2 s ON s.account_num = g.account_num AND s.snapshot_date = g.snapshot_date
),
account_lagged AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(valid_to) OVER w AS prev_valid_to, lag(client) OVER w AS prev_client
  FROM account_grid WINDOW w AS (PARTITION BY account_num ORDER BY snapshot_date)
),
account_starts AS (
  SELECT account_num, CASE WHEN present THEN valid_to ELSE prev_valid_to END AS valid_to, CASE WHEN present THEN client ELSE prev_client END AS client,
    CASE WHEN present THEN 0 ELSE 1 END AS deleted_flg,
    CASE WHEN prev_present IS NULL THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(snapshot_date AS TIMESTAMP) END AS effective_from,
    snapshot_date AS created_on
  FROM account_lagged
  WHERE prev_present IS NULL
     OR (present AND NOT prev_present)
     OR (NOT present AND prev_present)
     OR (present AND prev_present AND (valid_to IS DISTINCT FROM prev_valid_to OR client IS DISTINCT FROM prev_client))
),
account_hist AS (
  SELECT account_num, valid_to, client, CAST(deleted_flg AS INTEGER) AS deleted_flg, effective_from,
    coalesce(lead(effective_from) OVER (PARTITION BY account_num ORDER BY effective_from) - INTERVAL 1 SECOND,
             TIMESTAMP '2999-12-31 23:59:59') AS effective_to, created_on
  FROM account_starts
)
SELECT account_num, valid_to, client, deleted_flg, effective_from, effective_to FROM account_hist
