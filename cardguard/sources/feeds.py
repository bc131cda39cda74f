"""Validation and typing of delivered feed lines.

Each parser keeps every distinct line and attaches a reject ``reason`` (NULL
for a loadable line), so valid rows and the quarantine always partition the
input: nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import (blank_to_null, file_date, is_blank,
                                         parse_amount, parse_listing_date, parse_time,
                                         strip_spaces)

# Reject reasons in the order the checks run; a line carries the first failure.
TXN_REJECT_REASONS = ("missing_id", "bad_time", "bad_amount", "missing_card")
BLACKLIST_REJECT_REASONS = ("missing_passport", "bad_date")


def distinct_lines(lines: DataFrame, line_col: str = "line_no") -> DataFrame:
    """One row per (source_file, line number); a file delivered twice counts once."""
    return lines.dropDuplicates(["source_file", line_col])


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Type every transaction line and attach its first reject reason.

    Output: source_file, line_no, delivery_date, trans_id, trans_date, amt,
    card_num, oper_type, oper_result, terminal, reason, raw_id.  The input is
    not de-duplicated here, so callers that aggregate anyway (the fact load)
    avoid a shuffle; use :func:`distinct_lines` first for per-line output.
    """
    typed = F.struct(
        file_date("source_file").alias("delivery_date"),
        F.trim("transaction_id").alias("trans_id"),
        parse_time("transaction_date").alias("trans_date"),
        parse_amount("amount").alias("amt"),
        strip_spaces("card_num").alias("card_num"),
        blank_to_null("oper_type").alias("oper_type"),
        F.upper(blank_to_null("oper_result")).alias("oper_result"),
        blank_to_null("terminal").alias("terminal"))
    reason = (F.when(F.col("trans_id").isNull() | (F.col("trans_id") == ""), F.lit("missing_id"))
              .when(F.col("trans_date").isNull(), F.lit("bad_time"))
              .when(F.col("amt").isNull(), F.lit("bad_amount"))
              .when(F.col("card_num").isNull() | (F.col("card_num") == ""), F.lit("missing_card")))
    # Generated columns are not computed anew for a filter on the reason.
    return lines.select("source_file", "line_no", F.col("transaction_id").alias("raw_id"), F.inline(F.array(typed))).select(
        "source_file", "line_no", "delivery_date", "trans_id", "trans_date", "amt", "card_num", "oper_type",
        "oper_result", "terminal", reason.alias("reason"), "raw_id")


VALID_TXN_COLUMNS = ("source_file", "line_no", "delivery_date", "trans_id", "trans_date",
                     "amt", "card_num", "oper_type", "oper_result", "terminal")


def valid_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*VALID_TXN_COLUMNS)


def rejected_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "raw_id")


def read_transactions(lines: DataFrame) -> DataFrame:
    """Parsed operations, one per distinct valid file line."""
    return valid_transactions(parse_transaction_lines(distinct_lines(lines)))


def transaction_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct line that cannot be loaded."""
    return rejected_transactions(parse_transaction_lines(distinct_lines(lines)))


def _cell(c: str):
    return F.when(~is_blank(c), F.col(c))


def read_terminals(rows: DataFrame) -> DataFrame:
    """Typed terminal snapshot rows; cells kept as given, blank cells NULL."""
    return distinct_lines(rows, "row_no").select(
        "source_file", "row_no", file_date("source_file").alias("delivery_date"),
        _cell("terminal_id").alias("terminal_id"),
        _cell("terminal_type").alias("terminal_type"),
        _cell("terminal_city").alias("terminal_city"),
        _cell("terminal_address").alias("terminal_address"),
    )


def parse_blacklist_rows(rows: DataFrame) -> DataFrame:
    passport = F.trim("passport")
    entry_dt = parse_listing_date("date")
    reason = (F.when(passport.isNull() | (passport == ""), F.lit("missing_passport"))
              .when(entry_dt.isNull(), F.lit("bad_date")))
    return rows.select(
        "source_file", "row_no", file_date("source_file").alias("delivery_date"),
        passport.alias("passport_num"), entry_dt.alias("entry_dt"),
        reason.alias("reason"), F.col("date").alias("raw_date"),
        F.col("passport").alias("raw_passport"))


def read_blacklist(rows: DataFrame) -> DataFrame:
    """Valid listings, one per distinct workbook row."""
    return (parse_blacklist_rows(distinct_lines(rows, "row_no"))
            .filter(F.col("reason").isNull())
            .select("source_file", "row_no", "delivery_date", "passport_num", "entry_dt"))


def blacklist_rejects(rows: DataFrame) -> DataFrame:
    """Quarantined workbook rows with their file, row and reason."""
    return (parse_blacklist_rows(distinct_lines(rows, "row_no"))
            .filter(F.col("reason").isNotNull())
            .select("source_file", "row_no", "reason", "raw_date", "raw_passport"))


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Per delivery: lines, late lines and the largest lateness in days."""
    days_late = F.datediff("delivery_date", F.to_date("trans_date"))
    return (valid.groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(days_late > 0).alias("n_late"),
                 F.greatest(F.max(days_late), F.lit(0)).cast("int").alias("max_days_late")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per file: times delivered, distinct lines, lines repeating an earlier one."""
    from cardguard.schemas import TXN_FIELDS

    copies = (lines.groupBy("source_file", "line_no", *TXN_FIELDS)
              .agg(F.count(F.lit(1)).alias("copies")))
    # The promise is that rows equal in (source_file, line_no) are copies, so
    # grouping by all fields equals grouping by the line id.
    per_content = (copies.groupBy("source_file", *TXN_FIELDS)
                   .agg(F.count(F.lit(1)).alias("n_same"),
                        F.max("copies").alias("max_copies")))
    return (per_content.groupBy("source_file")
            .agg(F.max("max_copies").cast("int").alias("times_delivered"),
                 F.sum("n_same").alias("n_lines"),
                 F.sum(F.col("n_same") - 1).alias("n_repeated")))
