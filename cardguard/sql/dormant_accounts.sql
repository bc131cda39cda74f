-- dormant_accounts: expected rows, computed in DuckDB SQL over the delivered tables.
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
),
card_staged AS (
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
),
parsed_all AS (
  SELECT source_file, line_no,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date,
    trim(transaction_id) AS trans_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
    CASE WHEN regexp_full_match(replace(trim(amount), ',', '.'), '-?[0-9]+([.][0-9]{1,2})?')
         THEN TRY_CAST(replace(trim(amount), ',', '.') AS DECIMAL(10,2)) END AS amt,
    regexp_replace(card_num, '\s', '', 'g') AS card_num,
    nullif(trim(oper_type), '') AS oper_type,
    upper(nullif(trim(oper_result), '')) AS oper_result,
    nullif(trim(terminal), '') AS terminal,
    transaction_id AS raw_id
  FROM txn_feed
),
parsed AS (
  SELECT p.*,
    CASE WHEN p.trans_id IS NULL OR p.trans_id = '' THEN 'missing_id'
         WHEN p.trans_date IS NULL THEN 'bad_time'
         WHEN p.amt IS NULL THEN 'bad_amount'
         WHEN p.card_num IS NULL OR p.card_num = '' THEN 'missing_card' END AS reason
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM parsed_all) p
),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
facts AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal,
         min(delivery_date) AS first_delivery
  FROM valid GROUP BY trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
)
SELECT a.account_num, a.client,
  CASE WHEN NOT EXISTS (SELECT 1 FROM (SELECT * FROM card_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) c WHERE c.account_num = a.account_num) THEN 'no_card' ELSE 'no_operation' END AS reason
FROM (SELECT * FROM account_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) a
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM card_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) c WHERE c.account_num = a.account_num AND EXISTS (SELECT 1 FROM facts f WHERE f.card_num = c.card_num))
