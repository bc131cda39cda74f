-- validate_snapshots: expected rows, computed in DuckDB SQL over the delivered tables.
SELECT 'card' AS entity, snapshot_date, 'repeated_row' AS problem, count(*) - count(DISTINCT (card_num, account, create_dt, update_dt)) AS n_rows FROM card_snapshots GROUP BY snapshot_date HAVING n_rows > 0
UNION ALL SELECT 'account', snapshot_date, 'repeated_row', count(*) - count(DISTINCT (account, valid_to, client, create_dt, update_dt)) AS n FROM account_snapshots GROUP BY snapshot_date HAVING n > 0
UNION ALL SELECT 'client', snapshot_date, 'repeated_row', count(*) - count(DISTINCT (client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, create_dt, update_dt)) AS n FROM client_snapshots GROUP BY snapshot_date HAVING n > 0
UNION ALL SELECT 'card', c.snapshot_date, 'unknown_account', count(DISTINCT c.card_num) FROM card_snapshots c WHERE NOT EXISTS (SELECT 1 FROM account_snapshots a WHERE a.snapshot_date = c.snapshot_date AND a.account = c.account) GROUP BY c.snapshot_date
UNION ALL SELECT 'account', a.snapshot_date, 'unknown_client', count(DISTINCT a.account) FROM account_snapshots a WHERE NOT EXISTS (SELECT 1 FROM client_snapshots c WHERE c.snapshot_date = a.snapshot_date AND c.client_id = a.client) GROUP BY a.snapshot_date
