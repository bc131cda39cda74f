-- card_previous_operations: expected rows, computed in DuckDB SQL over the delivered tables.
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
)
SELECT trans_id, trans_date, card_num, amt, oper_result,
  lag(oper_result, 1) OVER w AS prev_result_1, lag(amt, 1) OVER w AS prev_amt_1,
  lag(oper_result, 2) OVER w AS prev_result_2, lag(amt, 2) OVER w AS prev_amt_2,
  lag(oper_result, 3) OVER w AS prev_result_3, lag(amt, 3) OVER w AS prev_amt_3, lag(trans_date, 3) OVER w AS prev_date_3
FROM facts WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_type NULLS FIRST, oper_result NULLS FIRST, terminal NULLS FIRST)
