"""Access to the delivered tables kept as Parquet under one folder.

Every delivery feed is stored as the lines (or sheet rows) of its files, one
row per line, so that the warehouse can be rebuilt from exactly what was
delivered.  ``BankTables`` reads them lazily; nothing is scanned until a
query runs, and column pruning reaches each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.schemas import (BLACKLIST_FIELDS, BLACKLIST_ROW_SCHEMA, TERMINAL_FIELDS, TERMINAL_ROW_SCHEMA, TXN_FIELDS,
                               TXN_LINE_SCHEMA)
from cardguard.sources.files import read_blacklist_workbooks, read_terminal_workbooks, read_transaction_files

LINE_TABLES = {"txn_feed": TXN_LINE_SCHEMA, "terminal_files": TERMINAL_ROW_SCHEMA, "blacklist_files": BLACKLIST_ROW_SCHEMA}
SNAPSHOT_TABLES = ("card_snapshots", "account_snapshots", "client_snapshots")


@dataclass
class BankTables:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        read = self.spark.read.schema(LINE_TABLES[name]) if name in LINE_TABLES else self.spark.read
        return read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def txn_feed(self) -> DataFrame:
        return self.table("txn_feed")

    @property
    def terminal_files(self) -> DataFrame:
        return self.table("terminal_files")

    @property
    def blacklist_files(self) -> DataFrame:
        return self.table("blacklist_files")

    @property
    def card_snapshots(self) -> DataFrame:
        return self.table("card_snapshots")

    @property
    def account_snapshots(self) -> DataFrame:
        return self.table("account_snapshots")

    @property
    def client_snapshots(self) -> DataFrame:
        return self.table("client_snapshots")

    def file_names(self) -> DataFrame:
        """Names (source_file) of all delivered files."""
        names = [self.table(t).select("source_file").distinct() for t in LINE_TABLES]
        return names[0].union(names[1]).union(names[2]).distinct()

    def lines_of(self, table: str, files: Sequence[str]) -> DataFrame:
        """The lines of some files; the names reach the scan as a filter."""
        return self.table(table).filter(F.col("source_file").isin(list(files)))


@dataclass
class DeliveredFiles(BankTables):
    """The delivered text files and workbooks themselves, anywhere below ``files``.

    The snapshots of cards, accounts and clients still come from ``folder``.
    """

    files: str = ""

    PATTERNS = {"txn_feed": "transactions_", "terminal_files": "terminals_", "blacklist_files": "passport_blacklist_"}

    def _paths(self) -> DataFrame:
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "{transactions_*.txt,terminals_*.xlsx,passport_blacklist_*.xlsx}").load(self.files)
        return found.select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"))

    def file_names(self) -> DataFrame:
        return self._paths().select("source_file").distinct()

    def table(self, name: str) -> DataFrame:
        return self.lines_of(name, None) if name in self.PATTERNS else super().table(name)

    def lines_of(self, table: str, files: Sequence[str] | None) -> DataFrame:
        """The lines of some files, or of all; only those files are opened."""
        paths = self._paths().filter(F.col("source_file").startswith(self.PATTERNS[table]))
        if files is not None:
            paths = paths.filter(F.col("source_file").isin(list(files)))
        found = [r["path"] for r in paths.collect()]  # one row per file
        read, fields = {
            "txn_feed": (read_transaction_files, ("line_no", TXN_FIELDS)),
            "terminal_files": (read_terminal_workbooks, ("row_no", TERMINAL_FIELDS)),
            "blacklist_files": (read_blacklist_workbooks, ("row_no", BLACKLIST_FIELDS)),
        }[table]
        if not found:
            return self.spark.createDataFrame([], f"source_file string, {fields[0]} long, " + ", ".join(
                f"{f} string" for f in fields[1]))
        return read(self.spark, found)


def spread(df: DataFrame, uneven: bool = False) -> DataFrame:
    """Spread a small input over every core before CPU-heavy per-row work.

    A table stored in few row groups scans into few partitions, so parsing it
    would run on a handful of cores.  When the scan has fewer partitions than
    the cluster's default parallelism it is repartitioned round-robin; a large
    input already has more splits than cores and is returned unchanged, so no
    shuffle is added at scale.  ``uneven`` tells that a few partitions hold all rows,
    as those of one delivery stand together in the table; these are always spread.
    """
    target, partitions = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if uneven or partitions < target:
        return df.repartition(max(target, partitions))
    return df
