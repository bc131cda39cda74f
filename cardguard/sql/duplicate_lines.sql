-- duplicate_lines: expected rows, computed in DuckDB SQL over the delivered tables.
WITH l AS (SELECT source_file, line_no, count(*) AS copies, any_value(transaction_id) AS f1, any_value(transaction_date) AS f2,
  any_value(amount) AS f3, any_value(card_num) AS f4, any_value(oper_type) AS f5, any_value(oper_result) AS f6, any_value(terminal) AS f7
  FROM txn_feed GROUP BY source_file, line_no),
r AS (SELECT a.source_file, a.line_no FROM l a WHERE EXISTS (SELECT 1 FROM l b WHERE b.source_file = a.source_file AND b.line_no < a.line_no
  AND b.f1 IS NOT DISTINCT FROM a.f1 AND b.f2 IS NOT DISTINCT FROM a.f2 AND b.f3 IS NOT DISTINCT FROM a.f3 AND b.f4 IS NOT DISTINCT FROM a.f4
  AND b.f5 IS NOT DISTINCT FROM a.f5 AND b.f6 IS NOT DISTINCT FROM a.f6 AND b.f7 IS NOT DISTINCT FROM a.f7))
SELECT l.source_file, CAST(max(copies) AS INTEGER) AS times_delivered, count(*) AS n_lines,
  count(r.line_no) AS n_repeated
FROM l LEFT JOIN r ON r.source_file = l.source_file AND r.line_no = l.line_no GROUP BY l.source_file
