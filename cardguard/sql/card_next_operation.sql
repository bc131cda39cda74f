-- card_next_operation: expected rows, computed in DuckDB SQL over the delivered tables.
WITH parsed_all AS (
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
account_staged AS (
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
client_staged AS (
  SELECT DISTINCT snapshot_date, client_id AS client_id, last_name AS last_name, first_name AS first_name, patronymic AS patronymic, date_of_birth AS date_of_birth, passport_num AS passport_num, passport_valid_to AS passport_valid_to, phone AS phone, create_dt, update_dt FROM client_snapshots
),
client_s2 AS (SELECT DISTINCT snapshot_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone FROM client_staged),
client_days AS (SELECT DISTINCT snapshot_date FROM client_s2),
client_keys AS (SELECT client_id, min(snapshot_date) AS first_date FROM client_s2 GROUP BY client_id),
client_grid AS (
  SELECT g.client_id, g.snapshot_date, s.snapshot_date IS NOT NULL AS present, s.last_name, s.first_name, s.patronymic, s.date_of_birth, s.passport_num, s.passport_valid_to, s.phone
  FROM (SELECT k.client_id, d.snapshot_date FROM client_keys k JOIN client_days d ON d.snapshot_date >= k.first_date) g
  LEFT JOIN client_s2 s ON s.client_id = g.client_id AND s.snapshot_date = g.snapshot_date
),
client_lagged AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(last_name) OVER w AS prev_last_name, lag(first_name) OVER w AS prev_first_name, lag(patronymic) OVER w AS prev_patronymic, lag(date_of_birth) OVER w AS prev_date_of_birth, lag(passport_num) OVER w AS prev_passport_num, lag(passport_valid_to) OVER w AS prev_passport_valid_to, lag(phone) OVER w AS prev_phone
  FROM client_grid WINDOW w AS (PARTITION BY client_id ORDER BY snapshot_date)
),
client_starts AS (
  SELECT client_id, CASE WHEN present THEN last_name ELSE prev_last_name END AS last_name, CASE WHEN present THEN first_name ELSE prev_first_name END AS first_name, CASE WHEN present THEN patronymic ELSE prev_patronymic END AS patronymic, CASE WHEN present THEN date_of_birth ELSE prev_date_of_birth END AS date_of_birth, CASE WHEN present THEN passport_num ELSE prev_passport_num END AS passport_num, CASE WHEN present THEN passport_valid_to ELSE prev_passport_valid_to END AS passport_valid_to, CASE WHEN present THEN phone ELSE prev_phone END AS phone,
    CASE WHEN present THEN 0 ELSE 1 END AS deleted_flg,
    CASE WHEN prev_present IS NULL THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(snapshot_date AS TIMESTAMP) END AS effective_from,
    snapshot_date AS created_on
  FROM client_lagged
  WHERE prev_present IS NULL
     OR (present AND NOT prev_present)
     OR (NOT present AND prev_present)
     OR (present AND prev_present AND (last_name IS DISTINCT FROM prev_last_name OR first_name IS DISTINCT FROM prev_first_name OR patronymic IS DISTINCT FROM prev_patronymic OR date_of_birth IS DISTINCT FROM prev_date_of_birth OR passport_num IS DISTINCT FROM prev_passport_num OR passport_valid_to IS DISTINCT FROM prev_passport_valid_to OR phone IS DISTINCT FROM prev_phone))
),
client_hist AS (
  SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, CAST(deleted_flg AS INTEGER) AS deleted_flg, effective_from,
    coalesce(lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from) - INTERVAL 1 SECOND,
             TIMESTAMP '2999-12-31 23:59:59') AS effective_to, created_on
  FROM client_starts
),
terminal_rows AS (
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
),
enriched AS (
  SELECT f.trans_id, f.trans_date, f.card_num, f.oper_type, f.amt, f.oper_result, f.terminal,
    c.account_num, a.valid_to AS account_valid_to, cl.client_id, cl.passport_num, cl.passport_valid_to,
    cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone, t.terminal_city,
    c.card_num IS NOT NULL AS card_matched, a.account_num IS NOT NULL AS account_matched,
    cl.client_id IS NOT NULL AS client_matched, t.terminal_id IS NOT NULL AS terminal_matched
  FROM facts f
  LEFT JOIN card_hist c ON c.card_num = f.card_num AND f.trans_date BETWEEN c.effective_from AND c.effective_to
  LEFT JOIN account_hist a ON a.account_num = c.account_num AND f.trans_date BETWEEN a.effective_from AND a.effective_to
  LEFT JOIN client_hist cl ON cl.client_id = a.client AND f.trans_date BETWEEN cl.effective_from AND cl.effective_to
  LEFT JOIN terminal_hist t ON t.terminal_id = f.terminal AND f.trans_date BETWEEN t.effective_from AND t.effective_to
)
SELECT trans_id, trans_date, card_num, amt, terminal_city AS city,
  lead(trans_id) OVER w AS next_trans_id, lead(trans_date) OVER w AS next_trans_date, lead(terminal_city) OVER w AS next_city,
  date_diff('second', trans_date, lead(trans_date) OVER w) AS gap_seconds
FROM enriched WHERE terminal_city IS NOT NULL WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_type NULLS FIRST, oper_result NULLS FIRST, terminal NULLS FIRST)
