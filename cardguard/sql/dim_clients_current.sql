-- dim_clients_current: expected rows, computed in DuckDB SQL over the delivered tables.
WITH client_staged AS (
  SELECT DISTINCT snapshot_date, client_id AS client_id, last_name AS last_name, first_name AS first_name, patronymic AS patronymic, date_of_birth AS date_of_birth, passport_num AS passport_num, passport_valid_to AS passport_valid_to, phone AS phone, create_dt, update_dt FROM client_snapshots
)
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, create_dt, update_dt FROM client_staged QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY snapshot_date DESC) = 1
