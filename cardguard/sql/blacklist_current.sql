-- blacklist_current: expected rows, computed in DuckDB SQL over the delivered tables.
WITH bl_parsed AS (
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
SELECT * FROM bl_current
