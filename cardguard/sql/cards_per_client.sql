-- cards_per_client: expected rows, computed in DuckDB SQL over the delivered tables.
WITH client_staged AS (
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
)
SELECT cl.client_id,
  (SELECT count(*) FROM (SELECT * FROM account_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) a WHERE a.client = cl.client_id) AS n_accounts,
  (SELECT count(*) FROM (SELECT * FROM card_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) c JOIN (SELECT * FROM account_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) a ON c.account_num = a.account_num WHERE a.client = cl.client_id) AS n_cards
FROM (SELECT * FROM client_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) cl
