"""cardguard: a Spark warehouse and fraud monitor for card-processing deliveries.

Daily deliveries (transaction text files, terminal and passport blacklist
workbooks, full snapshots of cards, accounts and clients) are validated,
loaded into SCD1 and SCD2 dimensions and duplicate-free fact tables, and
scanned by four fraud rules whose findings accumulate in a report table.

Everything is expressed as DataFrame plans over Parquet so that Catalyst and
AQE choose the physical strategy; Python runs on executors only to decode
workbooks.
"""

__all__ = ["session", "schemas", "jobs"]
