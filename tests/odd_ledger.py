"""A small synthetic ledger with many nulls, duplicates, overlapping periods and malformed files."""

import codecs
import csv
import io
import random
from datetime import date, datetime, timedelta

from saldo.sources.layouts import ALL_LAYOUTS, REPORT_LAYOUT
from saldo.tables import (
    ACCOUNTS,
    CHART,
    DELIVERIES,
    FORM_101_COPY,
    LOAD_LOGS,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    STAGED_ACCOUNTS,
)
from tests.support import write_folder

HOT_ACCOUNT = 7
KNOWN_ACCOUNTS = [*range(-1, 45), 2**62]
AMOUNTS = [None, 0.0, -0.0, 0.01, 10.0, -10.0, 250.75, -250.75, 1234.5, 99999.99, 3.0e7]
CURRENCIES = [None, 0, 10, 10, 11, 12]
ACCOUNT_TYPES = ["А"] * 5 + ["П"] * 5 + ["A", "п", " ", "", None]
CURRENCY_CODES = ["810", "810", "643", "840", "036", "", " 81", None]
ACCOUNT_PREFIXES = [
    "40702810",
    "40702643",
    "30102840",
    "20202036",
    "99999810",
    " 3010281",
]
ACCOUNT_NUMBERS = [
    *(prefix + "0" * 12 for prefix in ACCOUNT_PREFIXES),
    "3010",
    "3010 ",
    "",
    None,
]
NAMES = [
    'Счёт "особый"; первый',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " ",
    "NULL",
    "",
]

# Deliberately malformed values.
INVALID_VALUES = [
    *(
        "",
        " ",
        "NULL",
        "2018-02-30",
        "2018-1-5",
        "31.04.2018",
        "0000-01-01",
        "2018-01-05 ",
        "2018",
    ),
    *(
        "1,5",
        "1.",
        ".5",
        "1e",
        "1d",
        "NaN",
        " 7",
        "7\n",
        "٣",
        "9223372036854775808",
        "x" * 21,
    ),
]
EDGE_CASE_VALUES = ["+7", "007", "-9223372036854775808", "1E3", "29.02.2016", "😀"]


def _random_date(rng, start=date(2017, 12, 20), days=110):
    return start + timedelta(rng.randrange(days))


def _random_validity_period(rng, durations):
    start = rng.choice(
        [_random_date(rng), _random_date(rng, days=45), date(2010, 1, 1)]
    )
    return start, rng.choice(
        [None, date(2050, 12, 31), *(start + timedelta(n) for n in durations)]
    )


def _random_posting(rng):
    day = rng.choice(
        [_random_date(rng), _random_date(rng, date(2018, 1, 1), 12), date(2018, 3, 25)]
    )
    credit_account, debit_account = (
        rng.choice([HOT_ACCOUNT, rng.choice(KNOWN_ACCOUNTS), rng.randrange(50)])
        for _ in range(2)
    )
    delay = timedelta(
        days=rng.choice([-1, 0, 0, 0, 1, 2, 30]), minutes=rng.choice([0, 150, 1439])
    )
    loaded_at = datetime(day.year, day.month, day.day) + delay
    amounts = rng.choice(AMOUNTS), rng.choice(AMOUNTS)
    return (
        day,
        credit_account,
        debit_account,
        *amounts,
        rng.choice(CURRENCIES),
        loaded_at,
    )


def _random_postings(rng):
    rows = [_random_posting(rng) for _ in range(900)]
    for (
        day,
        credit_account,
        debit_account,
        credit,
        debit,
        currency,
        loaded_at,
    ) in rng.sample(rows, 120):
        negated = [None if amount is None else -amount for amount in (credit, debit)]
        reversal_date = day + timedelta(rng.randrange(-1, 4))
        rows.append(
            (
                reversal_date,
                credit_account,
                debit_account,
                *negated,
                currency,
                loaded_at,
            )
        )
        resent_at = loaded_at + timedelta(rng.choice([0, 40]))
        rows.append(
            (day, credit_account, debit_account, credit, debit, currency, resent_at)
        )
    account_chain = rng.sample(range(1000, 1030), 30)
    edges = [*zip(account_chain, account_chain[1:]), (2000, 2000)]
    return rows + [
        (_random_date(rng), *edge, 5.0, 5.0, 10, datetime(2018, 4, 9)) for edge in edges
    ]


def _random_account(rng):
    account = rng.choice(
        [HOT_ACCOUNT, *rng.choices(KNOWN_ACCOUNTS, k=4), rng.randrange(100, 110)]
    )
    attributes = map(
        rng.choice, (ACCOUNT_NUMBERS, ACCOUNT_TYPES, CURRENCIES, CURRENCY_CODES)
    )
    return (
        *_random_validity_period(rng, (-3, 0, 4, 4, 9, 9, 20, 40)),
        account,
        *attributes,
    )


def _random_accounts(rng):
    rows = [_random_account(rng) for _ in range(120)]
    for _, end, *attributes in rng.sample(rows, 60):
        if end:
            start = end + timedelta(rng.randrange(-1, 3))
            rows.append((start, rng.choice([None, start + timedelta(6)]), *attributes))
    return rows + rng.sample(rows, 15)


def _random_balance(rng):
    day = rng.choice([date(2017, 12, 31), date(2017, 6, 1)])
    return day, rng.randrange(50), rng.choice(CURRENCIES), rng.choice(AMOUNTS)


def _random_rate_row(rng):
    start, end = _random_validity_period(rng, (-1, 0, 0, 2, 2, 2, 9))
    start = rng.choice([start] * 9 + [date(2017, 12, 31)])
    rate = rng.choice([None, 0.0, 0.171, 1.0, 57.6002, 68.8668])
    return start, end, rng.choice([0, 11, 12]), rate, rng.choice(["840", "036", None])


def _random_chart_row(rng):
    code = rng.choice(["40702", "30102", "20202", "3010", None])
    chapter = rng.choice(
        [code, code, f" {code}", f"{code} ", f"\t{code}", "А", " ", None]
    )
    return (
        chapter,
        code,
        rng.choice([*NAMES, None]),
        rng.choice(["А", "П", "П", "A", None, None]),
    )


def _random_report_row(rng):
    line_key = (
        rng.choice([None, "40702"]),
        rng.choice([None, "40702"]),
        rng.choice(["А", None]),
    )
    amounts = (rng.choice([None, 0.0, 0.0, 0.0, 0.0, 1.5]) for _ in range(12))
    return date(2017, 5, 1), rng.choice([date(2017, 5, 31), None]), *line_key, *amounts


ROW_GENERATORS = {
    POSTINGS: _random_posting,
    ACCOUNTS: _random_account,
    SOURCE_BALANCES: _random_balance,
    RATES: _random_rate_row,
    CHART: _random_chart_row,
    FORM_101_COPY: _random_report_row,
}


def _format_value(rng, value):
    if isinstance(value, date):
        return value.strftime(rng.choice(["%Y-%m-%d", "%d.%m.%Y"]))
    return "" if value is None else str(value)


def _mutate_records(rng, records):
    """Apply at most one random mutation in place. Not every mutation makes the file invalid."""
    header = records[0]
    record = rng.choice(records[1:] or records)
    column_index = rng.randrange(len(header))
    match rng.randrange(22):
        case 0:
            header[column_index] = rng.choice(
                ["", "Сумма", f" {header[column_index]}", header[0]]
            )
        case 1:
            for row in records:
                del row[column_index]
        case 2:
            for row in records:
                row.append(rng.choice(["note", header[0]]))
        case 3:
            record.append("")
        case 4:
            record.pop()
        case 5:
            records.insert(
                rng.randrange(len(records) + 1), rng.choice([[], [], [" "], [""]])
            )
        case 6 | 7 | 8 | 9:
            record[column_index] = rng.choice(INVALID_VALUES)
        case 10 | 11:
            record[column_index] = rng.choice(EDGE_CASE_VALUES)


def _random_file_content(rng, layout):
    column_order = rng.sample(range(len(layout.fields)), len(layout.fields))
    apply_case = rng.choice([str.lower, str.lower, str.lower, str.upper, str.title])
    rows = [ROW_GENERATORS[layout.table](rng) for _ in range(rng.randrange(6))]
    records = [[apply_case(layout.fields[index].name) for index in column_order]]
    records += [
        [_format_value(rng, row[index]) for index in column_order] for row in rows
    ]
    _mutate_records(rng, records)

    out = io.StringIO()
    csv.writer(
        out,
        delimiter=rng.choice([layout.separator] * 20 + ["|"]),
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerows(records)
    text = rng.choice(
        [out.getvalue()] * 20 + [out.getvalue().rstrip("\r\n")] * 8 + ["", "\r\n"]
    )
    bom, charset = rng.choice(
        [(b"", "utf-8")] * (20 if layout == REPORT_LAYOUT else 4)
        + [(b"", "windows-1251"), (b"", "koi8-r"), (codecs.BOM_UTF8, "utf-8")]
        + [(codecs.BOM_UTF16_LE, "utf-16le"), (codecs.BOM_UTF16_BE, "utf-16be")]
    )
    return bom + text.encode(charset, "replace") + rng.choice([b""] * 30 + [b"\x98"])


def _random_deliveries(rng):
    files = []
    for layout in ALL_LAYOUTS * 40:
        target = rng.choice([layout.table.name] * 30 + [layout.table.name.upper()])
        content = _random_file_content(rng, layout)
        for _ in range(rng.choice([1] * 9 + [3])):
            delay = timedelta(minutes=rng.choice([0, 20, 1440, 4000, 4001]))
            received_at = datetime(2018, 2, 13) + delay
            files.append(
                (f"{target}_{rng.randrange(4)}.csv", target, received_at, None, content)
            )
    file_ids = rng.sample(range(-5, 1000), len(files))
    return [(file_id, *file) for file_id, file in zip(file_ids, files)]


def _random_staged_accounts(rng, accounts):
    rows = []
    for row_id in rng.sample(range(1000), 300):
        existing, new = rng.choice(accounts), _random_account(rng)
        updated = (existing[0], new[1], existing[2], *new[3:])
        raw_values = [_format_value(rng, value) for value in rng.choice([new, updated])]
        for _ in range(rng.choice([0, 0, 1, 2])):
            raw_values[rng.randrange(7)] = rng.choice(
                [*INVALID_VALUES, *EDGE_CASE_VALUES, *NAMES, None]
            )
        rows.append((row_id, *raw_values))
    return rows


def _random_load_logs(rng):
    rows = []
    for log_id in rng.sample(range(500), 150):
        start = datetime(2018, 3, rng.choice([24, 25]), 1, 59, 59, 999999)
        end = start + timedelta(
            microseconds=rng.choice([-5, 0, 1, 999, 1001, 10**6, 8 * 10**9])
        )
        timestamps = (
            rng.choice([timestamp] * 8 + [None]) for timestamp in (start, end)
        )
        table_name = rng.choice(
            ["FT_POSTING_F", "ft_posting_f", "MD_ACCOUNT_D", "счета", "", None]
        )
        rows.append(
            (log_id, table_name, *timestamps, rng.choice([None, 0, 17, 17, 2**40]))
        )
    return rows


def _boundary_rows():
    """Return rows with boundary values for dates, 64-bit keys and Unicode characters."""
    min_key = -(2**63)
    max_key = 2**63 - 1
    now = datetime(2018, 1, 9)
    days = [date(1, 3, 1), date(1582, 10, 10), date(1899, 12, 31), date.max]
    header = "oper_date;credit_account_rk;debet_account_rk"
    return {
        POSTINGS: [
            *(
                (day, min_key, max_key, 1e15, -1e15, 11, datetime(day.year, 3, 1))
                for day in days
            ),
            *((day, HOT_ACCOUNT, min_key, 3.0, None, max_key, now) for day in days),
            *[(now.date(), 3, min_key, 1.0, 2.0, None, now)] * 200,
        ],
        ACCOUNTS: [
            (days[0], date.max, min_key, ACCOUNT_NUMBERS[0], "А", 11, "840"),
            (days[2], None, min_key, ACCOUNT_NUMBERS[0], "А", 11, "840"),
            (date.max, date.max, max_key, "😀" * 6, chr(0xFFFF), None, None),
            (now.date(), None, max_key, chr(0xFFFF), "😀", None, "😀"),
        ],
        RATES: [
            *((day, None, 11, 2.0, "840") for day in days),
            (now.date(), None, 10, -2.0, None),
        ],
        DELIVERIES: [
            (
                file_id,
                "old.csv",
                POSTINGS.name,
                now,
                None,
                f"{header}\n{day};1;2".encode(),
            )
            for file_id, day in zip((min_key, 5000, 5001, max_key), days)
        ],
        LOAD_LOGS: [(1000, "X", datetime(1, 3, 1), datetime(9999, 12, 31), 5)],
    }


def write(folder, seed=1):
    rng = random.Random(seed)
    accounts = _random_accounts(rng)
    rows_by_table = {
        POSTINGS: _random_postings(rng),
        ACCOUNTS: accounts,
        SOURCE_BALANCES: [_random_balance(rng) for _ in range(70)],
        RATES: [_random_rate_row(rng) for _ in range(150)],
        CHART: [_random_chart_row(rng) for _ in range(24)],
        STAGED_ACCOUNTS: _random_staged_accounts(rng, accounts),
        DELIVERIES: _random_deliveries(rng),
        LOAD_LOGS: _random_load_logs(rng),
    }
    for table, rows in _boundary_rows().items():
        rows_by_table[table] += rows
    return write_folder(folder, rows_by_table)
