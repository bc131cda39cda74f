-- delivery_manifest: expected rows, computed in DuckDB SQL over the delivered tables.
WITH files AS (
  SELECT source_file,
    CASE WHEN starts_with(source_file, 'transactions') THEN 'transactions'
         WHEN starts_with(source_file, 'terminals') THEN 'terminals'
         WHEN starts_with(source_file, 'passport_blacklist') THEN 'passport_blacklist' END AS feed,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS delivery_date
  FROM (SELECT source_file FROM txn_feed UNION SELECT source_file FROM terminal_files UNION SELECT source_file FROM blacklist_files)
),
manifest AS (
  SELECT delivery_date, count(DISTINCT source_file) AS n_files, CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds,
    count(DISTINCT feed) = 3 AS complete
  FROM files GROUP BY delivery_date
)
SELECT * FROM manifest
