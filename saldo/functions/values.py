"""Strict parsing of text values. Each function takes and returns a Spark SQL expression.

Spark's casts are too lenient for a ledger: they trim spaces, read ``2018`` as a date and ``1d``
or ``NaN`` as a number. These parsers return null unless the whole text matches the expected format.
"""

# Accepted formats: yyyy-MM-dd, dd.MM.yyyy, time of day, integers and decimal numbers.
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
DOTTED_DATE_PATTERN = rf"[0-9]{{2}}\.[0-9]{{2}}\.{YEAR_PATTERN}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
INTEGER_PATTERN = r"[+-]?[0-9]++"
DOUBLE_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE]{INTEGER_PATTERN})?"

TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "double": DOUBLE_PATTERN,
    "boolean": "true|false",
    "timestamp_ntz": f"{ISO_DATE_PATTERN}[T ]{TIME_PATTERN}",
}


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern; a trailing line break is rejected."""
    return rf"rlike({text}, r'\A(?:{pattern})\z')"


def empty_to_null(text: str) -> str:
    """Convert an empty string to null. Whitespace and the string "NULL" are left unchanged."""
    return f"if({text} != '', {text}, NULL)"


def parse_date(text: str) -> str:
    return f"""try_cast(CASE
        WHEN {is_full_match(text, ISO_DATE_PATTERN)} THEN {text}
        WHEN {is_full_match(text, DOTTED_DATE_PATTERN)}
            THEN substr({text}, 7, 4) || '-' || substr({text}, 4, 2) || '-' || substr({text}, 1, 2)
    END AS date)"""


def parse_value(text: str, type_name: str) -> str:
    """Parse text as a Spark SQL type, returning null if empty, malformed or out of range."""
    if type_name == "string":
        return empty_to_null(text)
    if type_name == "date":
        return parse_date(text)
    return f"if({is_full_match(text, TYPE_PATTERNS[type_name])}, try_cast({text} AS {type_name}), NULL)"
