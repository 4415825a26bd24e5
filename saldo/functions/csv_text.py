"""Parsing of CSV text stored in a column. Functions take and return Spark SQL expressions.

Spark's CSV reader assumes one header and one encoding per scan, and ``from_csv`` parses a single
record with a fixed number of fields. These vary between delivered files, so they are parsed here.

Records end in LF or CRLF. A field that starts with a double quote may contain separators, line
breaks and doubled quotes up to its closing quote. Any other quote, a lone CR and a backslash are
literal text. All quantifiers are possessive, so matching is linear and needs no stack.
"""

import re

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
LINE_END_PATTERN = r"(?:\r?\n|\z)"


def _field_pattern(separator: str) -> str:
    return rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def _record_pattern(separator: str) -> str:
    unquoted_record = rf'[^"\r\n]*+(?={LINE_END_PATTERN})'
    field = _field_pattern(separator)
    return rf"{unquoted_record}|{field}(?:{re.escape(separator)}{field})*+"


def split_records(text: str, separator: str) -> str:
    """Split text into records without line terminators. Empty lines become empty strings."""
    return rf"regexp_extract_all({text}, r'(?!\z)({_record_pattern(separator)}){LINE_END_PATTERN}')"


def first_record(text: str, separator: str) -> str:
    """Return the first non-empty record, or an empty string if there is none."""
    return rf"regexp_extract({text}, r'\A(?:\r?\n)*+({_record_pattern(separator)})')"


def has_unclosed_quote(line: str, separator: str) -> str:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    escaped_sep = re.escape(separator)
    closed_field = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_sep}]*+'
    return rf"NOT rlike({line}, r'\A{closed_field}(?:{escaped_sep}{closed_field})*+\z')"


def split_fields(record: str, separator: str) -> str:
    """Split a record into unquoted fields, preserving whitespace."""
    escaped_sep = re.escape(separator)
    fields = f"regexp_extract_all('{separator}' || {record}, r'{escaped_sep}({_field_pattern(separator)})')"
    quoted_pattern = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"?+(.*)'
    content, suffix = (
        f"regexp_extract(field, r'{quoted_pattern}', {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    return f"""if(
        contains({record}, '"'),
        transform({fields}, field -> {unquoted}),
        split({record}, r'{escaped_sep}')
    )"""
