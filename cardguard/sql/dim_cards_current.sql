-- dim_cards_current: expected rows, computed in DuckDB SQL over the delivered tables.
WITH card_staged AS (
  SELECT DISTINCT snapshot_date, regexp_replace(card_num, '\s', '', 'g') AS card_num, account AS account_num, create_dt, update_dt FROM card_snapshots
)
SELECT card_num, account_num, create_dt, update_dt FROM card_staged QUALIFY row_number() OVER (PARTITION BY card_num ORDER BY snapshot_date DESC) = 1
