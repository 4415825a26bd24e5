"""Warehouse table definitions: columns, constraints and partitioning.

The spellings ``debet`` and ``cource`` match the column names in the bank's source systems.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column, its Spark SQL type, and the constraints enforced at load time."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table in one layer of the warehouse.

    ``day_column`` is the date partition column. A ``loaded`` table is appended to in load batches;
    any other table is computed and refreshed by overwriting whole partitions. A single batch can
    span all tables that share a ``batch_log``.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    day_column: str | None = None
    loaded: bool = False
    batch_log: str = "loads"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def make_double_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "double") for name in names)


# Detail layer: records as delivered by the bank's source systems.

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", "double"),
        Field("debet_amount", "double"),
        Field("currency_rk", "bigint"),
        Field("loaded_at", "timestamp_ntz", required=True),
    ),
    day_column="oper_date",
    loaded=True,
)
# Deduplication key for postings: every column except the arrival timestamp.
POSTING_VALUE_COLUMNS = tuple(name for name in POSTINGS.columns if name != "loaded_at")

SOURCE_BALANCES = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", "double"),
    ),
    loaded=True,
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", max_length=20),
        Field("char_type", "string", max_length=1),
        Field("currency_rk", "bigint"),
        Field("currency_code", "string", max_length=3),
    ),
    loaded=True,
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", "double"),
        Field("code_iso_num", "string", max_length=3),
    ),
    loaded=True,
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string"),
        Field("ledger_account", "string"),
        Field("ledger_name", "string"),
        Field("characteristic", "string"),
    ),
    loaded=True,
)

# Mart layer: tables derived from the detail layer.

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)
TURNOVER_MART = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        *make_double_fields(*TURNOVER_AMOUNTS),
    ),
    day_column="on_date",
)

BALANCE_MART = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        *make_double_fields("balance_out", "balance_out_rub"),
    ),
    day_column="on_date",
)

FORM_101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_AMOUNTS = tuple(
    f"{measure}_{suffix}"
    for measure in FORM_101_MEASURES
    for suffix in ("rub", "val", "total")
)
FORM_101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string"),
        Field("ledger_account", "string"),
        Field("characteristic", "string"),
        *make_double_fields(*FORM_101_AMOUNTS),
    ),
    day_column="from_date",
)
FORM_101_COPY = Table("dm", "dm_f101_round_f_v2", FORM_101.fields, loaded=True)

# Audit layer: one row per successful load.

LOAD_LOGS = Table(
    "logs",
    "load_logs",
    (
        Field("log_id", "bigint", required=True),
        Field("table_name", "string", max_length=50),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz"),
        Field("row_count", "bigint"),
    ),
    loaded=True,
)

# Control layer: operational metadata for loads. Each table is created by the job that needs it.

FILE_JOURNAL = Table(
    "ctl",
    "file_journal",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", "string"),
        Field("target_table", "string"),
        Field("loaded", "boolean"),
        Field("row_count", "bigint"),
        Field("reason", "string"),
        Field("log_id", "bigint"),
    ),
    loaded=True,
)

QUARANTINE = Table(
    "ctl",
    "quarantined_records",
    (
        Field("file_id", "bigint", required=True),
        Field("record_number", "bigint"),
        Field("column_name", "string"),
        Field("reason", "string"),
        Field("record_text", "string"),
    ),
    loaded=True,
)

WITHDRAWALS = Table(
    "ctl",
    "withdrawn_files",
    (
        Field("file_id", "bigint", required=True),
        Field("target_table", "string"),
        Field("row_count", "bigint"),
        Field("withdrawn_at", "timestamp_ntz"),
    ),
    loaded=True,
)

# Staging layer: input that has arrived but is not loaded yet. Read-only for the warehouse.

DELIVERIES = Table(
    "stg",
    "extract_files",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("target_table", "string", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("declared_charset", "string"),
        Field("content", "binary", required=True),
    ),
)

STAGED_ACCOUNTS = Table(
    "stg",
    "stg_account_d",
    (
        Field("stg_row_id", "bigint", required=True),
        *(Field(name, "string") for name in ACCOUNTS.columns),
    ),
)

REJECTED_ACCOUNTS = Table(
    "ctl",
    "rejected_account_rows",
    (
        *STAGED_ACCOUNTS.fields,
        Field("error_column", "string"),
        Field("error", "string"),
    ),
    loaded=True,
)

DETAIL_TABLES = (POSTINGS, SOURCE_BALANCES, ACCOUNTS, RATES, CHART)
CORE_TABLES = (
    *DETAIL_TABLES,
    TURNOVER_MART,
    BALANCE_MART,
    FORM_101,
    FORM_101_COPY,
    LOAD_LOGS,
)
CONTROL_TABLES = (FILE_JOURNAL, QUARANTINE, WITHDRAWALS, REJECTED_ACCOUNTS)
