-- dim_accounts_current: expected rows, computed in DuckDB SQL over the delivered tables.
WITH account_staged AS (
  SELECT DISTINCT snapshot_date, account AS account_num, valid_to AS valid_to, client AS client, create_dt, update_dt FROM account_snapshots
)
SELECT account_num, valid_to, client, create_dt, update_dt FROM account_staged QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY snapshot_date DESC) = 1
