-- scd1_classify: expected rows, computed in DuckDB SQL over the delivered tables.
WITH card_staged AS (
  SELECT DISTINCT snapshot_date, regexp_replace(card_num, '\s', '', 'g') AS card_num, account AS account_num, create_dt, update_dt FROM card_snapshots
),
account_staged AS (
  SELECT DISTINCT snapshot_date, account AS account_num, valid_to AS valid_to, client AS client, create_dt, update_dt FROM account_snapshots
),
client_staged AS (
  SELECT DISTINCT snapshot_date, client_id AS client_id, last_name AS last_name, first_name AS first_name, patronymic AS patronymic, date_of_birth AS date_of_birth, passport_num AS passport_num, passport_valid_to AS passport_valid_to, phone AS phone, create_dt, update_dt FROM client_snapshots
)
SELECT 'card' AS entity, s.card_num AS key_value, s.snapshot_date,
  CASE WHEN p.card_num IS NULL THEN 'insert' ELSE 'update' END AS class
FROM card_staged s LEFT JOIN LATERAL (SELECT * FROM card_staged q WHERE q.card_num = s.card_num AND q.snapshot_date < s.snapshot_date ORDER BY q.snapshot_date DESC LIMIT 1) p ON true
WHERE p.card_num IS NULL OR s.account_num IS DISTINCT FROM p.account_num OR s.create_dt IS DISTINCT FROM p.create_dt OR s.update_dt IS DISTINCT FROM p.update_dt
UNION ALL
SELECT 'account' AS entity, s.account_num AS key_value, s.snapshot_date,
  CASE WHEN p.account_num IS NULL THEN 'insert' ELSE 'update' END AS class
FROM account_staged s LEFT JOIN LATERAL (SELECT * FROM account_staged q WHERE q.account_num = s.account_num AND q.snapshot_date < s.snapshot_date ORDER BY q.snapshot_date DESC LIMIT 1) p ON true
WHERE p.account_num IS NULL OR s.valid_to IS DISTINCT FROM p.valid_to OR s.client IS DISTINCT FROM p.client OR s.create_dt IS DISTINCT FROM p.create_dt OR s.update_dt IS DISTINCT FROM p.update_dt
UNION ALL
SELECT 'client' AS entity, s.client_id AS key_value, s.snapshot_date,
  CASE WHEN p.client_id IS NULL THEN 'insert' ELSE 'update' END AS class
FROM client_staged s LEFT JOIN LATERAL (SELECT * FROM client_staged q WHERE q.client_id = s.client_id AND q.snapshot_date < s.snapshot_date ORDER BY q.snapshot_date DESC LIMIT 1) p ON true
WHERE p.client_id IS NULL OR s.last_name IS DISTINCT FROM p.last_name OR s.first_name IS DISTINCT FROM p.first_name OR s.patronymic IS DISTINCT FROM p.patronymic OR s.date_of_birth IS DISTINCT FROM p.date_of_birth OR s.passport_num IS DISTINCT FROM p.passport_num OR s.passport_valid_to IS DISTINCT FROM p.passport_valid_to OR s.phone IS DISTINCT FROM p.phone OR s.create_dt IS DISTINCT FROM p.create_dt OR s.update_dt IS DISTINCT FROM p.update_dt
