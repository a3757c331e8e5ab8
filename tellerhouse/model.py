"""The bank's data model: dimensions, feeds, tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Sentinels: the end date of current SCD2 versions, and a table's watermark before its first load.
OPEN_END = datetime(2999, 12, 31)
INITIAL_WATERMARK = datetime(1899, 1, 1)

# Maximum length, in characters, of each warehouse text column.
TEXT_LIMITS = {
    "account_num": 50,
    "client": 20,
    "client_id": 20,
    "last_name": 50,
    "first_name": 50,
    "patronymic": 50,
    "passport_num": 20,
    "phone": 20,
    "card_num": 30,
    "terminal_id": 10,
    "terminal_type": 5,
    "terminal_city": 50,
    "terminal_address": 300,
    "trans_id": 20,
    "oper_type": 20,
    "oper_result": 20,
    "terminal": 10,
}


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True, eq=False)
class Dimension:
    """A business entity tracked as a type 2 slowly changing dimension (SCD2).

    ``columns`` lists the business key first, then the tracked attributes. ``source_names`` maps
    warehouse column names to their names in the operational database, where they differ.
    """

    name: str
    columns: Mapping[str, DataType]
    source_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def live_keys_table(self) -> str:
        """The staging table of all keys still present in the source, used to detect deletes."""
        return f"stg_{self.name}_del"

    @property
    def history_table(self) -> str:
        return f"dim_{self.name}_hist"

    def source_name(self, column: str) -> str:
        return self.source_names.get(column, column)


ACCOUNTS = Dimension(
    "accounts",
    {"account_num": TEXT, "valid_to": DATE, "client": TEXT},
    source_names={"account_num": "account"},
)
CARDS = Dimension(
    "cards",
    {"card_num": TEXT, "account_num": TEXT},
    source_names={"account_num": "account"},
)
CLIENTS = Dimension(
    "clients",
    {
        "client_id": TEXT,
        "last_name": TEXT,
        "first_name": TEXT,
        "patronymic": TEXT,
        "date_of_birth": DATE,
        "passport_num": TEXT,
        "passport_valid_to": DATE,
        "phone": TEXT,
    },
)
TERMINALS = Dimension(
    "terminals",
    {
        "terminal_id": TEXT,
        "terminal_type": TEXT,
        "terminal_city": TEXT,
        "terminal_address": TEXT,
    },
)
DATABASE_DIMENSIONS = (ACCOUNTS, CARDS, CLIENTS)
DIMENSIONS = (*DATABASE_DIMENSIONS, TERMINALS)

TRANSACTIONS = "fact_transactions"
BLACKLIST = "fact_passport_blacklist"
STAGED_TRANSACTIONS = "stg_transactions"
STAGED_BLACKLIST = "stg_passport_blacklist"
REPORT = "rep_fraud"
WATERMARKS = "meta_dwh"
LINES = "transaction_lines"
WORKBOOKS = "feed_workbooks"
FRAUD_REVIEWS = "fraud_reviews"
RECEIPTS = "feed_receipts"


@dataclass(frozen=True)
class Feed:
    """A feed of dated files: the name used in its filenames, its source table and target table."""

    name: str
    source_table: str
    target_table: str


TRANSACTIONS_FEED = Feed("transactions", LINES, TRANSACTIONS)
TERMINALS_FEED = Feed("terminals", WORKBOOKS, TERMINALS.history_table)
BLACKLIST_FEED = Feed("passport_blacklist", WORKBOOKS, BLACKLIST)
FEEDS = (TRANSACTIONS_FEED, TERMINALS_FEED, BLACKLIST_FEED)

TRANSACTION_COLUMNS = {
    "trans_id": TEXT,
    "trans_date": TIMESTAMP,
    "card_num": TEXT,
    "oper_type": TEXT,
    "amt": MONEY,
    "oper_result": TEXT,
    "terminal": TEXT,
}
BLACKLIST_COLUMNS = {"passport_num": TEXT, "entry_dt": DATE}
REPORT_COLUMNS = {
    "event_dt": TIMESTAMP,
    "passport": TEXT,
    "fio": TEXT,
    "phone": TEXT,
    "event_type": INT,
    "report_dt": DATE,
}
# Partition column for stored transactions: the date part of trans_date.
DAY_COLUMN = "trans_day"
# Lineage metadata identifying the run and source file of an ingested row.
LINEAGE_COLUMNS = {"run_no": INT, "file_dt": DATE, "file_path": TEXT}
# Ascending sort key stored with report rows to preserve their order.
REPORT_POSITION = "position"
VERSION_COLUMNS = {
    "effective_from": TIMESTAMP,
    "effective_to": TIMESTAMP,
    "deleted_flg": BOOLEAN,
}

INPUT_SCHEMAS = {
    **{
        dimension.source_table: schema(
            **{
                dimension.source_name(name): dtype
                for name, dtype in dimension.columns.items()
            },
            create_dt=TIMESTAMP,
            update_dt=TIMESTAMP,
        )
        for dimension in DATABASE_DIMENSIONS
    },
    LINES: schema(file_path=TEXT, line_no=LONG, raw_line=TEXT),
    WORKBOOKS: schema(file_path=TEXT, modified_at=TIMESTAMP, file_bytes=BinaryType()),
    FRAUD_REVIEWS: schema(trans_id=TEXT, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN),
    RECEIPTS: schema(receipt_id=LONG, file_path=TEXT, received_at=TIMESTAMP),
}

WAREHOUSE_SCHEMAS = {
    **{d.history_table: schema(**d.columns, **VERSION_COLUMNS) for d in DIMENSIONS},
    TRANSACTIONS: schema(**TRANSACTION_COLUMNS),
    BLACKLIST: schema(**BLACKLIST_COLUMNS),
    **{d.staging_table: schema(**d.columns, update_dt=TIMESTAMP) for d in DIMENSIONS},
    **{d.live_keys_table: schema(**{d.key: TEXT}) for d in DIMENSIONS},
    STAGED_TRANSACTIONS: schema(**TRANSACTION_COLUMNS),
    STAGED_BLACKLIST: schema(**BLACKLIST_COLUMNS, update_dt=TIMESTAMP),
    WATERMARKS: schema(
        table_name=TEXT,
        max_update_dt=TIMESTAMP,
        run_no=INT,
        run_time=TIMESTAMP,
        first_day=DATE,
        last_day=DATE,
        withdrawn_dt=DATE,
    ),
    REPORT: schema(run_no=INT, **REPORT_COLUMNS),
}

SCHEMAS = INPUT_SCHEMAS | WAREHOUSE_SCHEMAS

HISTORY_TABLES = tuple(dimension.history_table for dimension in DIMENSIONS)
FACT_TABLES = (TRANSACTIONS, BLACKLIST)
WATERMARKED_TABLES = (*HISTORY_TABLES, *FACT_TABLES, REPORT)
