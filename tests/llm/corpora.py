"""Small test corpora. All text is synthetic, including the malformed and toxic samples."""

import os
import random

import pyarrow as pa

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "schw ung ich ber öst ach zel".split(),
    "cc": "жи ра ну ст ов ле да ки".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "word",
    "\0 nul\0s \0\0",
    "12 345 ?!",
    "It's  we'll ' 's ''t  they'RE\n\n  x y z  ",
    "日本語のテキスト 😀👍🏽 İstanbul ǅ é ▁",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "-" * 5000,
    "ab " * 3000,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words=80, lang="aa"):
    """Generate deterministic random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def table(spark, rows, schema, num_partitions=3):
    columns = zip(*rows) if rows else [[]] * len(schema)
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(schema.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(num_partitions)


def make_documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples.

    Plain texts use their index as ``doc_id``.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    padded_rows = [row + ("aa", "site")[len(row) - 2 :] for row in rows]
    return table(spark, padded_rows, DOCUMENT_SCHEMA, num_partitions)


def make_labels(spark, rows, label_col="quality"):
    return table(spark, list(rows), {"doc_id": pa.int64(), label_col: pa.int32()})


def make_benchmark(spark, rows):
    return table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
