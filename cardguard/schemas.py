"""Table schemas, sentinel times and the dimension specifications."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Version bounds of the history tables: intervals are closed at both ends at
# one-second grain, an open version ends at OPEN_END, and a key's first
# version starts at the entity's FIRST_FROM (cards 2001-01-01, others 1900).
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
FIRST_FROM_DEFAULT = dt.datetime(1900, 1, 1)
FIRST_FROM_CARDS = dt.datetime(2001, 1, 1)
# Load metadata starts every table at this time before its first load.
METADATA_START = dt.datetime(2001, 1, 1)

# Fraud report event codes, stored as text.
EVENT_PASSPORT = "1"
EVENT_ACCOUNT = "2"
EVENT_CITY = "3"
EVENT_AMOUNT_PROBE = "4"

# Feed names and the file name prefixes that identify them.
FEED_PREFIXES = (
    ("transactions", "transactions"),
    ("terminals", "terminals"),
    ("passport_blacklist", "passport_blacklist"),
)

# The seven columns that identify an operation in the fact table.
OPERATION_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt",
                     "oper_result", "terminal")
REPORT_KEY = ("event_dt", "passport", "fio", "phone", "event_type")

AMOUNT_TYPE = T.DecimalType(10, 2)

TXN_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("card_num", T.StringType()),
    T.StructField("oper_type", T.StringType()),
    T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()),
])
TXN_FIELDS = ("transaction_id", "transaction_date", "amount", "card_num",
              "oper_type", "oper_result", "terminal")

TERMINAL_ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("row_no", T.LongType(), False),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
])
TERMINAL_FIELDS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")

BLACKLIST_ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("row_no", T.LongType(), False),
    T.StructField("date", T.StringType()),
    T.StructField("passport", T.StringType()),
])
BLACKLIST_FIELDS = ("date", "passport")


@dataclass(frozen=True)
class DimensionSpec:
    """How one entity's snapshot becomes SCD1 and SCD2 tables.

    ``columns`` maps snapshot columns to warehouse names, in output order;
    ``key`` and ``tracked`` use warehouse names.  ``strip_key`` removes white
    space from the key (card numbers arrive with and without group blanks).
    """

    entity: str
    key: str
    columns: tuple
    tracked: tuple
    first_from: dt.datetime
    strip_key: bool = False
    scd1_only: tuple = field(default=())
    history_table: str = ""
    current_table: str = ""

    @property
    def source_key(self) -> str:
        for src, dst in self.columns:
            if dst == self.key:
                return src
        raise KeyError(self.key)

    @property
    def scd1_columns(self) -> tuple:
        return (self.key,) + self.tracked + self.scd1_only


CARDS = DimensionSpec(
    entity="card", key="card_num",
    columns=(("card_num", "card_num"), ("account", "account_num"),
             ("create_dt", "create_dt"), ("update_dt", "update_dt")),
    tracked=("account_num",), first_from=FIRST_FROM_CARDS, strip_key=True,
    scd1_only=("create_dt", "update_dt"),
    history_table="DWH_DIM_CARDS_HIST", current_table="DWH_DIM_CARDS")

ACCOUNTS = DimensionSpec(
    entity="account", key="account_num",
    columns=(("account", "account_num"), ("valid_to", "valid_to"), ("client", "client"),
             ("create_dt", "create_dt"), ("update_dt", "update_dt")),
    tracked=("valid_to", "client"), first_from=FIRST_FROM_DEFAULT,
    scd1_only=("create_dt", "update_dt"),
    history_table="DWH_DIM_ACCOUNTS_HIST", current_table="DWH_DIM_ACCOUNTS")

CLIENTS = DimensionSpec(
    entity="client", key="client_id",
    columns=(("client_id", "client_id"), ("last_name", "last_name"),
             ("first_name", "first_name"), ("patronymic", "patronymic"),
             ("date_of_birth", "date_of_birth"), ("passport_num", "passport_num"),
             ("passport_valid_to", "passport_valid_to"), ("phone", "phone"),
             ("create_dt", "create_dt"), ("update_dt", "update_dt")),
    tracked=("last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
             "passport_valid_to", "phone"),
    first_from=FIRST_FROM_DEFAULT, scd1_only=("create_dt", "update_dt"),
    history_table="DWH_DIM_CLIENTS_HIST", current_table="DWH_DIM_CLIENTS")

TERMINALS = DimensionSpec(
    entity="terminal", key="terminal_id",
    columns=(("terminal_id", "terminal_id"), ("terminal_type", "terminal_type"),
             ("terminal_city", "terminal_city"), ("terminal_address", "terminal_address")),
    tracked=("terminal_type", "terminal_city", "terminal_address"),
    first_from=FIRST_FROM_DEFAULT,
    history_table="DWH_DIM_TERMINALS_HIST")

DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS, TERMINALS)

# Persistent warehouse tables tracked by the load metadata, in creation order.
PERSISTENT_TABLES = ("DWH_FACT_TRANSACTIONS", "DWH_FACT_PASSPORT_BLACKLIST",
                     "DWH_DIM_CARDS_HIST", "DWH_DIM_ACCOUNTS_HIST", "DWH_DIM_CLIENTS_HIST",
                     "DWH_DIM_TERMINALS_HIST", "REP_FRAUD")
