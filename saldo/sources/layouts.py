"""CSV file layouts and header requirements for each table."""

from __future__ import annotations

from dataclasses import dataclass

from saldo.tables import (
    ACCOUNTS,
    CHART,
    FORM_101_COPY,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    Field,
    Table,
)

# Populated at load time. Only exported files include this column.
ARRIVAL_COLUMN = "loaded_at"


@dataclass(frozen=True)
class FileLayout:
    """CSV dialect and validation rules for a table's files.

    By default, header columns are matched by name, ignoring order and case. Optional columns may
    be omitted, and unknown columns are rejected. With ``exact_header``, every column must be
    present in lower case, and unknown columns are ignored.

    By default, any encoding is accepted, empty lines are skipped and missing trailing fields are
    null. A ``strict`` file must match the export format: UTF-8 without a BOM, no empty lines, and
    the same number of fields in every record as in the header.
    """

    table: Table
    separator: str = ";"
    exact_header: bool = False
    strict: bool = False

    @classmethod
    def of_export(cls, table: Table) -> FileLayout:
        return cls(table, ",", strict=True)

    @property
    def fields(self) -> tuple[Field, ...]:
        source_fields = tuple(
            field for field in self.table.fields if field.name != ARRIVAL_COLUMN
        )
        return self.table.fields if self.strict else source_fields

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name for field in self.fields if field.required or self.exact_header
        ]


CHART_LAYOUT = FileLayout(CHART)
BALANCE_LAYOUT = FileLayout(SOURCE_BALANCES)
POSTING_LAYOUT = FileLayout(POSTINGS)
ACCOUNT_LAYOUT = FileLayout(ACCOUNTS)
RATE_LAYOUT = FileLayout(RATES, ",", exact_header=True)
REPORT_LAYOUT = FileLayout.of_export(FORM_101_COPY)

EXTRACT_LAYOUTS = (CHART_LAYOUT, BALANCE_LAYOUT, POSTING_LAYOUT, ACCOUNT_LAYOUT)
DETAIL_LAYOUTS = (*EXTRACT_LAYOUTS, RATE_LAYOUT)
ALL_LAYOUTS = (*DETAIL_LAYOUTS, REPORT_LAYOUT)
