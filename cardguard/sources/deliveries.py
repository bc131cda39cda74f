"""Delivery discovery: which dated deliveries exist, which are complete, and
which to process next.

A delivery is the set of files sharing the date in their names.  Dates are
parsed, never sorted as text, so 01042024 comes after 02032024.  All tables
here hold one row per file or per date, so they stay small however large the
feeds grow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import feed_of, file_date

N_FEEDS = 3


def delivery_files(*line_tables: DataFrame) -> DataFrame:
    """Distinct files of the given line tables with their feed and date."""
    names = None
    for t in line_tables:
        part = t.select("source_file").distinct()
        names = part if names is None else names.unionByName(part)
    return (names.distinct()
            .select("source_file", feed_of("source_file").alias("feed"),
                    file_date("source_file").alias("delivery_date")))


def delivery_manifest(files: DataFrame) -> DataFrame:
    """One row per delivery date: files, feeds present and completeness."""
    return (files.filter(F.col("delivery_date").isNotNull())
            .groupBy("delivery_date")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count_distinct("feed").cast("int").alias("n_feeds"))
            .withColumn("complete", F.col("n_feeds") == N_FEEDS))


def processed_frame(spark: SparkSession, dates: Iterable) -> DataFrame:
    rows = [(d,) for d in dates]
    return spark.createDataFrame(rows, "delivery_date date")


def pending_deliveries(manifest: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """Complete, unprocessed deliveries before the first incomplete one.

    ``seq`` numbers them from 1 in date order.  The manifest has one row per
    date, so the global window here sorts a table bounded by the calendar.
    """
    todo = manifest
    if processed is not None:
        todo = todo.join(processed.select("delivery_date").distinct(), "delivery_date",
                         "left_anti")
    everything = Window.partitionBy()
    todo = todo.withColumn(
        "first_gap", F.min(F.when(~F.col("complete"), F.col("delivery_date"))).over(everything))
    ready = todo.filter(F.col("complete") & (F.col("first_gap").isNull()
                                             | (F.col("delivery_date") < F.col("first_gap"))))
    return ready.select(
        "delivery_date",
        F.row_number().over(Window.orderBy("delivery_date")).cast("int").alias("seq"))


def load_audit(txn_parsed: DataFrame, terminal_rows: DataFrame,
               blacklist_parsed: DataFrame) -> DataFrame:
    """Lines read, loaded and rejected per delivery and feed.

    Inputs are already one row per distinct line with a ``reason`` column
    (NULL when valid); terminal rows are all loadable.
    """
    def per_feed(df: DataFrame, feed: str, valid) -> DataFrame:
        return (df.groupBy("delivery_date")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(valid).alias("n_valid"))
                .withColumn("feed", F.lit(feed)))

    out = (per_feed(txn_parsed, "transactions", F.col("reason").isNull())
           .unionByName(per_feed(terminal_rows, "terminals", F.lit(True)))
           .unionByName(per_feed(blacklist_parsed, "passport_blacklist",
                                 F.col("reason").isNull())))
    return out.select("delivery_date", "feed", "n_rows", "n_valid",
                      (F.col("n_rows") - F.col("n_valid")).alias("n_rejected"))
