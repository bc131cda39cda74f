-- scd2_cards: expected rows, computed in DuckDB SQL over the delivered tables.
WITH card_staged AS (
  SELECT DISTINCT snapshot_date, regexp_replace(card_num, '\s', '', 'g') AS card_num, account AS account_num, create_dt, update_dt FROM card_snapshots
),
card_s2 AS (SELECT DISTINCT snapshot_date, card_num, account_num FROM card_staged),
card_days AS (SELECT DISTINCT snapshot_date FROM card_s2),
card_keys AS (SELECT card_num, min(snapshot_date) AS first_date FROM card_s2 GROUP BY card_num),
card_grid AS (
  SELECT g.card_num, g.snapshot_date, s.snapshot_date IS NOT NULL AS present, s.account_num
  FROM (SELECT k.card_num, d.snapshot_date FROM card_keys k JOIN card_days d ON d.snapshot_date >= k.first_date) g
  LEFT JOIN card_s2 s ON s.card_num = g.card_num AND s.snapshot_date = g.snapshot_date
),
card_lagged AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(account_num) OVER w AS prev_account_num
  FROM card_grid WINDOW w AS (PARTITION BY card_num ORDER BY snapshot_date)
),
card_starts AS (
  SELECT card_num, CASE WHEN present THEN account_num ELSE prev_account_num END AS account_num,
    CASE WHEN present THEN 0 ELSE 1 END AS deleted_flg,
    CASE WHEN prev_present IS NULL THEN TIMESTAMP '2001-01-01 00:00:00' ELSE CAST(snapshot_date AS TIMESTAMP) END AS effective_from,
    snapshot_date AS created_on
  FROM card_lagged
  WHERE prev_present IS NULL
     OR (present AND NOT prev_present)
     OR (NOT present AND prev_present)
     OR (present AND prev_present AND (account_num IS DISTINCT FROM prev_account_num))
),
card_hist AS (
  SELECT card_num, account_num, CAST(deleted_flg AS INTEGER) AS deleted_flg, effective_from,
    coalesce(lead(effective_from) OVER (PARTITION BY card_num ORDER BY effective_from) - INTERVAL 1 SECOND,
             TIMESTAMP '2999-12-31 23:59:59') AS effective_to, created_on
  FROM card_starts
)
SELECT card_num, account_num, deleted_flg, effective_from, effective_to FROM card_hist
