-- flagged_passports: expected rows, computed in DuckDB SQL over the delivered tables.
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
bl_parsed AS (
  SELECT source_file, row_no,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date,
    trim(passport) AS passport_num,
    coalesce(
      CASE WHEN regexp_full_match(trim(date), '[0-9]{2}[.][0-9]{2}[.][0-9]{2}') THEN
        CAST(try_strptime(substr(trim(date), 1, 6) ||
             CASE WHEN CAST(substr(trim(date), 7, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END ||
             substr(trim(date), 7, 2), '%d.%m.%Y') AS DATE) END,
      CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
        CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS entry_dt
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM blacklist_files)
),
bl_rows AS (
  SELECT * FROM bl_parsed WHERE passport_num IS NOT NULL AND passport_num <> '' AND entry_dt IS NOT NULL
),
bl_facts AS (
  SELECT passport_num, entry_dt, min(delivery_date) AS first_delivery FROM bl_rows GROUP BY ALL
),
bl_current AS (
  SELECT passport_num, min(entry_dt) AS first_entry_dt, count(DISTINCT entry_dt) AS n_listings
  FROM bl_facts GROUP BY passport_num
)
SELECT client_id, passport_num, passport_valid_to,
  CASE WHEN expired AND listed THEN 'both' WHEN expired THEN 'expired' ELSE 'blacklisted' END AS reason
FROM (SELECT c.*, coalesce(c.passport_valid_to <= DATE '2024-03-08', false) AS expired,
  EXISTS (SELECT 1 FROM bl_current b WHERE b.passport_num = c.passport_num AND b.first_entry_dt <= DATE '2024-03-08') AS listed
  FROM (SELECT * FROM client_hist WHERE deleted_flg = 0 AND TIMESTAMP '2024-03-08 00:00:00' BETWEEN effective_from AND effective_to) c) WHERE expired OR listed
