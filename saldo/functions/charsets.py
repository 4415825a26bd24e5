"""Encoding detection and decoding for binary file content."""

import codecs

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    substr,
    substring,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARKS = {
    "utf-8-bom": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

# Validity checks cannot distinguish single-byte charsets, so assume this one.
FALLBACK_CHARSET = "windows-1251"

# Maps each byte to the code point of the same value, which allows regex matching on raw bytes.
BYTE_PRESERVING_CHARSET = "iso-8859-1"


def enable_decoding(spark: SparkSession) -> None:
    """Configure the session to decode any Java charset and replace invalid bytes with U+FFFD.

    Existing settings are preserved, so a session that disables these options fails on such files.
    """
    for config_key in (
        "spark.sql.legacy.javaCharsets",
        "spark.sql.legacy.codingErrorAction",
    ):
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, "true")


def _starts_with(content: Column, prefix: bytes) -> Column:
    return substring(content, 1, len(prefix)) == lit(prefix)


def detect_encoding(
    content: Column, fallback: Column | str = FALLBACK_CHARSET
) -> Column:
    """Detect the encoding from the BOM, or else return ``ascii``, ``utf-8`` or the fallback."""
    as_utf8 = content.cast("string")
    is_single_byte = length(as_utf8) == length(content)
    return coalesce(
        *(
            when(_starts_with(content, bom), name)
            for name, bom in BYTE_ORDER_MARKS.items()
        ),
        when(is_valid_utf8(as_utf8), when(is_single_byte, "ascii").otherwise("utf-8")),
        lit(fallback),
    )


def decode_utf16(body: Column, charset: str) -> Column:
    """Decode UTF-16, first replacing unpaired high surrogates, as Java drops the next character."""
    unit, replacement = (
        (".{}", "\xfd\xff") if charset == "utf-16le" else ("{}.", "\xff\xfd")
    )
    non_high, high, low = map(
        unit.format, (r"[^\xd8-\xdb]", r"[\xd8-\xdb]", r"[\xdc-\xdf]")
    )
    unpaired = rf"(?s)\G((?:{non_high}|{high}{low})*+){high}(?=..)"
    sanitized = regexp_replace(
        decode(body, BYTE_PRESERVING_CHARSET), unpaired, f"$1{replacement}"
    )
    return decode(encode(sanitized, BYTE_PRESERVING_CHARSET), charset)


def _decode_with_bom(content: Column, encoding: str) -> Column:
    bom = BYTE_ORDER_MARKS[encoding]
    body = substr(content, lit(len(bom) + 1))
    is_utf8 = bom == codecs.BOM_UTF8
    text = (
        make_valid_utf8(body.cast("string"))
        if is_utf8
        else decode_utf16(body, encoding)
    )
    return when(_starts_with(content, bom), text)


def decode_text(content: Column, fallback: Column | str = FALLBACK_CHARSET) -> Column:
    """Decode using the detected encoding and strip the BOM. Requires :func:`enable_decoding`."""
    return coalesce(
        *(_decode_with_bom(content, encoding) for encoding in BYTE_ORDER_MARKS),
        try_validate_utf8(content.cast("string")),
        call_function("decode", content, lit(fallback)),
    )
