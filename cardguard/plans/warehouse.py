"""The warehouse derived from everything delivered so far.

``Warehouse`` turns the delivered line tables and snapshots into the
warehouse tables as lazy DataFrames: parsed lines and quarantine, the two
fact tables, SCD1 and SCD2 dimensions.  Each table is computed in a single
pass over its input (no per-delivery loop), and equals what loading the
deliveries one by one in date order produces; the daily pipeline in
:mod:`cardguard.plans.pipeline` does the one-by-one load for real.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import strip_spaces
from cardguard.operators import facts as facts_ops
from cardguard.operators import scd
from cardguard.operators.sequences import DEFAULT_HOT_KEY_ROWS, HotKeys, find_hot_keys
from cardguard.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, DimensionSpec
from cardguard.sources import feeds
from cardguard.sources.tables import BankTables, spread


class Warehouse:
    def __init__(self, tables: BankTables, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS):
        self.tables = tables
        self.spark = tables.spark
        self.hot_key_rows = hot_key_rows

    # -- feeds -------------------------------------------------------------
    @cached_property
    def txn_parsed(self) -> DataFrame:
        """Every distinct transaction line, typed, with its reject reason."""
        return feeds.parse_transaction_lines(feeds.distinct_lines(self.tables.txn_feed))

    @cached_property
    def transactions(self) -> DataFrame:
        return feeds.valid_transactions(self.txn_parsed)

    @cached_property
    def transaction_rejects(self) -> DataFrame:
        return feeds.rejected_transactions(self.txn_parsed)

    @cached_property
    def terminal_rows(self) -> DataFrame:
        return feeds.read_terminals(self.tables.terminal_files)

    @cached_property
    def blacklist_parsed(self) -> DataFrame:
        return feeds.parse_blacklist_rows(feeds.distinct_lines(self.tables.blacklist_files,
                                                               "row_no"))

    @cached_property
    def blacklist_rows(self) -> DataFrame:
        return feeds.read_blacklist(self.tables.blacklist_files)

    # -- facts -------------------------------------------------------------
    @cached_property
    def valid_lines(self) -> DataFrame:
        """Valid transaction lines, copies included."""
        return feeds.valid_transactions(feeds.parse_transaction_lines(spread(self.tables.txn_feed)))

    @cached_property
    def facts(self) -> DataFrame:
        """The transaction fact table with each operation's first delivery.

        Lines are not de-duplicated first: the aggregation over the seven
        operation columns collapses copies anyway, saving a shuffle.
        """
        return facts_ops.operations_table(self.valid_lines)

    @cached_property
    def blacklist_facts(self) -> DataFrame:
        valid = (feeds.parse_blacklist_rows(self.tables.blacklist_files)
                 .filter(F.col("reason").isNull()))
        return facts_ops.blacklist_table(valid)

    @cached_property
    def blacklist_current(self) -> DataFrame:
        return facts_ops.blacklist_current(self.blacklist_facts)

    # -- dimensions --------------------------------------------------------
    def snapshots(self, spec: DimensionSpec) -> DataFrame:
        if spec is TERMINALS:
            return scd.stage_snapshots(self.terminal_rows, spec, date_col="delivery_date")
        raw = {CARDS.entity: self.tables.card_snapshots,
               ACCOUNTS.entity: self.tables.account_snapshots,
               CLIENTS.entity: self.tables.client_snapshots}[spec.entity]
        return scd.stage_snapshots(raw, spec)

    def history(self, spec: DimensionSpec) -> DataFrame:
        """SCD2 history after every snapshot, with the internal ``created_on``."""
        return scd.history_from_snapshots(self.snapshots(spec), spec)

    def current(self, spec: DimensionSpec) -> DataFrame:
        """SCD1 table after every snapshot."""
        return scd.scd1_current(self.snapshots(spec), spec)

    def history_as_of(self, spec: DimensionSpec, load_date) -> DataFrame:
        return scd.history_state_as_of(self.history(spec), load_date)

    def current_as_of(self, spec: DimensionSpec, load_date) -> DataFrame:
        staged = self.snapshots(spec).filter(F.col("snapshot_date") <= F.lit(load_date).cast("date"))
        return scd.scd1_current(staged, spec)

    # -- skew --------------------------------------------------------------
    @cached_property
    def hot_cards(self) -> HotKeys:
        """Cards with more operations than one window task should sort.

        Counted over the delivered lines' card column alone, so finding them
        reads one column instead of parsing every line.  A card's line count
        bounds its operations from above (copies and rejected lines count
        too); the set only chooses which cards the sequence windows split into
        time buckets, and the windows' results do not depend on it.
        """
        cards = (self.tables.txn_feed.select(strip_spaces("card_num").alias("card_num"))
                 .filter(F.col("card_num").isNotNull()))
        return find_hot_keys(cards, "card_num", self.hot_key_rows)
