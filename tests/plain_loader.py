"""Pure-Python reference implementation of the per-file ingestion rules, used as a test oracle."""

import codecs
import csv
import io
import re
from datetime import datetime

from saldo.sources.layouts import ALL_LAYOUTS

LAYOUTS = {layout.table.name: layout for layout in ALL_LAYOUTS}

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")

# The csv module treats a lone CR as a record terminator, so mask it with a private-use character.
LONE_CR_PLACEHOLDER = chr(0xE000)


def decode(content):
    """Return the detected encoding name and the decoded text."""
    if content.startswith(codecs.BOM_UTF8):
        return "utf-8-bom", content[3:].decode("utf-8", "replace")
    if content.startswith(codecs.BOM_UTF16_LE):
        return "utf-16le", content[2:].decode("utf-16le", "replace")
    if content.startswith(codecs.BOM_UTF16_BE):
        return "utf-16be", content[2:].decode("utf-16be", "replace")
    try:
        return "ascii" if content.isascii() else "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        return "windows-1251", content.decode("windows-1251", "replace")


def split(text, separator):
    """Parse CSV text into a list of fields per record. An empty line yields an empty list."""
    lines = io.StringIO(re.sub("\r(?!\n)", LONE_CR_PLACEHOLDER, text), newline="")
    return [
        [field.replace(LONE_CR_PLACEHOLDER, "\r") for field in record]
        for record in csv.reader(lines, delimiter=separator)
    ]


def read_lines(file):
    layout = LAYOUTS.get(file["target_table"])
    return split(decode(file["content"])[1], layout.separator if layout else ";")


def read_records(file):
    return [record for record in read_lines(file) if record]


def parse(text, type_name):
    """Parse a string as the given type, returning None if it is malformed."""
    if type_name == "bigint":
        is_bigint = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_bigint else None
    if type_name == "double":
        return float(text) if NUMBER_PATTERN.fullmatch(text) else None
    if type_name == "date":
        for pattern, date_format in (
            (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
            (r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y"),
        ):
            if re.fullmatch(pattern, text, re.ASCII):
                try:
                    return datetime.strptime(text, date_format).date()
                except ValueError:
                    return None
        return None
    return text


def find_header_errors(file):
    layout = LAYOUTS[file["target_table"]]
    records = read_records(file)
    if not records:
        return {("no_header", None)}
    known_columns = [field.name for field in layout.fields]
    if layout.exact_header:
        return {("missing", name) for name in known_columns if name not in records[0]}
    columns = [name.lower() for name in records[0]]
    required_columns = [field.name for field in layout.fields if field.required]
    return (
        {("missing", name) for name in required_columns if name not in columns}
        | {("unknown", name) for name in columns if name not in known_columns}
        | {("repeated", name) for name in columns if columns.count(name) > 1}
    )


def _validate_record(record, columns, layout):
    if len(record) > len(columns):
        return None, (None, "surplus_field")
    if len(record) < len(columns) and layout.strict:
        return None, (None, "missing_field")
    raw_values = dict(reversed(list(zip(columns, record + [""] * len(columns)))))
    values = []
    for field in layout.fields:
        text = raw_values.get(field.name, "")
        values.append(parse(text, field.type) if text else None)
        if not text and field.required:
            return None, (field.name, "missing")
        if text and values[-1] is None:
            return None, (field.name, "malformed")
        if field.max_length and len(text) > field.max_length:
            return None, (field.name, "too_long")
    return tuple(values), None


def validate_records(file):
    """Return ``(values, error)`` for each record in a file, or None if its header is invalid."""
    if find_header_errors(file):
        return None
    layout = LAYOUTS[file["target_table"]]
    header, *records = read_records(file)
    columns = header if layout.exact_header else [name.lower() for name in header]
    return [_validate_record(record, columns, layout) for record in records]


def accepted_rows(file):
    """Return the rows a file adds to its target table, or None if the file is rejected."""
    layout = LAYOUTS[file["target_table"]]
    results = validate_records(file)
    if results is None or any(error for _, error in results):
        return None
    if layout.strict:
        if decode(file["content"])[0] not in ("ascii", "utf-8") or [] in read_lines(
            file
        ):
            return None
    audit_values = (file["received_at"],) if "loaded_at" in layout.table.columns else ()
    return [values + audit_values for values, _ in results]


def loaded_rows(files, table):
    table_files = (file for file in files if file["target_table"] == table.name)
    return [row for file in table_files for row in accepted_rows(file) or []]
