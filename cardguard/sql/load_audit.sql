-- load_audit: expected rows, computed in DuckDB SQL over the delivered tables.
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
terminal_rows AS (
  SELECT source_file, row_no,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date,
    CASE WHEN trim(terminal_id) <> '' THEN terminal_id END AS terminal_id,
    CASE WHEN trim(terminal_type) <> '' THEN terminal_type END AS terminal_type,
    CASE WHEN trim(terminal_city) <> '' THEN terminal_city END AS terminal_city,
    CASE WHEN trim(terminal_address) <> '' THEN terminal_address END AS terminal_address
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM terminal_files)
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
)
SELECT delivery_date, 'transactions' AS feed, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_valid, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected FROM parsed GROUP BY delivery_date
UNION ALL SELECT delivery_date, 'terminals', count(*), count(*), 0 FROM terminal_rows GROUP BY delivery_date
UNION ALL SELECT delivery_date, 'passport_blacklist', count(*), count(*) FILTER (WHERE passport_num <> '' AND entry_dt IS NOT NULL),
  count(*) - count(*) FILTER (WHERE passport_num <> '' AND entry_dt IS NOT NULL) FROM bl_parsed GROUP BY delivery_date
