"""Compare decoding and value parsing with the Python reference on malformed synthetic input."""

import codecs
from itertools import product

import pytest

from saldo.functions.values import parse_value
from saldo.sources.deliveries import with_text
from saldo.tables import CHART, DELIVERIES, Field, Table
from tests import plain_loader
from tests.odd_ledger import INVALID_VALUES, EDGE_CASE_VALUES
from tests.support import make_delivery, make_dataframe, generate_sequences

TEXTS = Table("test", "texts", (Field("text", "string"),))

UTF8_PIECES = [bytes([byte]) for byte in b";\x80\x90\x98\xa0\xc0\xd0\xe0\xed\xf0\xf4"]
UTF16_UNITS = [0x3B, 0x410, 0xD83D, 0xDE00, 0xD8D8, 0xFEFF, 0xFFFE]


@pytest.mark.parametrize(
    "mark, pieces",
    [
        (b"", UTF8_PIECES),
        (codecs.BOM_UTF8, UTF8_PIECES),
        (
            codecs.BOM_UTF16_LE,
            [b";", *(unit.to_bytes(2, "little") for unit in UTF16_UNITS)],
        ),
        (
            codecs.BOM_UTF16_BE,
            [b";", *(unit.to_bytes(2, "big") for unit in UTF16_UNITS)],
        ),
    ],
    ids=["unmarked", "utf-8", "utf-16le", "utf-16be"],
)
def test_decoding_malformed_bytes_matches_python(spark, mark, pieces):
    deliveries = [
        make_delivery(0, CHART, mark + content)
        for content in generate_sequences(pieces, 4)
    ]
    decoded_df = with_text(make_dataframe(spark, DELIVERIES, deliveries)).select(
        "content", "encoding", "text"
    )
    for content, *actual in decoded_df.collect():
        assert tuple(actual) == plain_loader.decode(content), content


@pytest.mark.parametrize("type_name", ["bigint", "double", "date"])
def test_value_parsing_matches_python(spark, type_name):
    padded_numbers = [f"{number:02}" for number in range(33)]
    date_parts = list(
        product(
            ("0000", "0001", "1582", "1900", "2000", "9999"),
            padded_numbers,
            padded_numbers,
        )
    )
    raw_values = [
        *generate_sequences("+-01.eE d", 4),
        *("-".join(parts) for parts in date_parts),
        *(".".join(reversed(parts)) for parts in date_parts),
        *INVALID_VALUES,
        *EDGE_CASE_VALUES,
        *("0" * 30 + "7", "0.1" + "3" * 30, "1e-999"),
    ]
    df = make_dataframe(spark, TEXTS, [(text,) for text in raw_values])
    for text, value in df.selectExpr("text", parse_value("text", type_name)).collect():
        assert value == plain_loader.parse(text, type_name), text
