"""Charset classification from byte frequencies, trained on sender-declared labels.

Validity checks cannot distinguish the single-byte Cyrillic charsets, but each maps the common
letters to different bytes.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    collect_list,
    count,
    decode,
    explode,
    is_valid_utf8,
    isnotnull,
    lit,
    map_from_entries,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from saldo.functions.accounts import ASSET, LIABILITY
from saldo.functions.charsets import (
    BYTE_PRESERVING_CHARSET,
    FALLBACK_CHARSET,
    detect_encoding,
)
from saldo.learning.splits import split_by_id
from saldo.session import materialize, new_scratch_path, materialize_to_parquet
from saldo.sources.file_scans import read_byte_lines

# Bytes that distinguish charsets: UTF-16 null bytes and all non-ASCII bytes.
FEATURE_BYTES = [0, *range(128, 256)]

# Every charset has a total training weight of 1, so the smoothing must be much smaller.
SMOOTHING = 1e-4

# Sanity limit: more distinct labels than this cannot all be valid charset names.
MAX_CHARSETS = 256

SINGLE_BYTE_CHARSETS = (FALLBACK_CHARSET, "koi8-r", "ibm866")

# Text known to occur in deliveries: the account types and the lowercase Cyrillic letters.
SEED_TEXTS = (ASSET, LIABILITY, "".join(map(chr, range(ord("а"), ord("я") + 1))))


def _extract_feature_bytes(content_col: str) -> Column:
    return regexp_extract_all(
        decode(content_col, BYTE_PRESERVING_CHARSET), lit(r"[\x00\x80-\xff]"), 0
    )


def _compute_byte_frequencies(files: DataFrame) -> DataFrame:
    """Compute relative frequencies of ``FEATURE_BYTES`` as ``features`` for non-ASCII files."""
    file_bytes = files.filter(
        decode("content", BYTE_PRESERVING_CHARSET).rlike(r"[\x80-\xff]")
    ).select(
        "file_id",
        "declared_charset",
        "split",
        _extract_feature_bytes("content").alias("bytes"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(chr, FEATURE_BYTES)), "bytes", "counts"
    )
    normalizer = Normalizer(p=1.0, inputCol="counts", outputCol="features")
    return normalizer.transform(vectorizer.transform(file_bytes)).drop(
        "bytes", "counts"
    )


def _scan_byte_frequencies(files: DataFrame) -> DataFrame:
    """Compute byte-frequency ``features`` for non-UTF-8 files on disk, counting by input split."""
    is_valid = is_valid_utf8(col("bytes").cast("string")).alias("is_valid")
    counts = (
        read_byte_lines(files)
        .select("file_id", is_valid, "bytes")
        .select(
            "file_id",
            "is_valid",
            explode(_extract_feature_bytes("bytes")).alias("byte"),
        )
        .groupBy("file_id", "byte")
        .agg(count("*").alias("count"), bool_and("is_valid").alias("is_valid"))
        .groupBy("file_id")
        .agg(
            map_from_entries(collect_list(struct("byte", "count"))).alias("counts"),
            F.sum("count").alias("total"),
            bool_and("is_valid").alias("is_valid"),
        )
    )
    frequencies = transform(
        lit(list(map(chr, FEATURE_BYTES))),
        lambda byte: zeroifnull(try_element_at("counts", byte)) / col("total"),
    )
    return counts.filter("NOT is_valid").select(
        "file_id", array_to_vector(frequencies).alias("features")
    )


def predict_charsets(files: DataFrame) -> DataFrame:
    """Return ``(file_id, split, predicted_charset)`` for each non-ASCII file.

    The model is naive Bayes over byte frequencies, fitted to the ``train`` split. Class weights
    are balanced, so rare charsets are recognised as well as common ones.
    """
    split = split_by_id("file_id", "declared_charset")
    return _fit_and_predict(_compute_byte_frequencies(files.select("*", split)))


def guess_single_byte_charsets(files: DataFrame) -> DataFrame:
    """Return ``(file_id, guessed_charset)`` for files that have no BOM and are not valid UTF-8.

    The labelled files are augmented with ``SEED_TEXTS`` encoded in each charset, so the model can
    also predict charsets that no sender has declared yet.

    Each file provides either its ``content`` or a ``path``, which supports any file size. Files on
    disk that have a BOM may also get a prediction, which the loader ignores.
    """
    spark = files.sparkSession
    schema_template = spark.createDataFrame(
        [], "content binary, declared_charset string, path string"
    )
    files = files.unionByName(schema_template.limit(0), allowMissingColumns=True)
    label = col("declared_charset")
    split = split_by_id("file_id", "declared_charset")
    ambiguous_files = (
        files.filter(detect_encoding(col("content")) == FALLBACK_CHARSET)
        .withColumn("declared_charset", when(label.isin(*SINGLE_BYTE_CHARSETS), label))
        .select("file_id", "declared_charset", split, "content")
    )
    seed_rows = ", ".join(
        f"(NULL, '{charset}', 'train', X'{text.encode(charset).hex()}')"
        for charset in SINGLE_BYTE_CHARSETS
        for text in SEED_TEXTS
    )
    features = _compute_byte_frequencies(
        ambiguous_files.union(spark.sql(f"VALUES {seed_rows}"))
    )
    if not (on_disk := files.filter(isnotnull("path"))).isEmpty():
        features = features.unionByName(
            _scan_byte_frequencies(on_disk), allowMissingColumns=True
        )
    predictions = _fit_and_predict(features).selectExpr(
        "file_id", "predicted_charset AS guessed_charset"
    )
    return materialize_to_parquet(
        predictions.dropna(), new_scratch_path(spark, "charsets")
    )


def with_guessed_charsets(files: DataFrame) -> DataFrame:
    """Add ``guessed_charset``, which takes precedence over the loader's fallback charset."""
    return files.join(guess_single_byte_charsets(files), "file_id", "left")


def _fit_and_predict(features: DataFrame) -> DataFrame:
    dataset = materialize(features)
    training = dataset.filter("split = 'train'")
    class_counts = dict(
        training.groupBy("declared_charset").count().limit(MAX_CHARSETS + 1).collect()
    )
    if len(class_counts) > MAX_CHARSETS:
        raise ValueError(f"the senders' labels name more than {MAX_CHARSETS} charsets")
    charsets = sorted(class_counts)
    if len(charsets) < 2:
        constant_prediction = lit(charsets[0] if charsets else None).cast("string")
        return dataset.select(
            "file_id", "split", constant_prediction.alias("predicted_charset")
        )

    label = array_position(lit(charsets), col("declared_charset")) - 1
    weight = lit([1 / class_counts[charset] for charset in charsets])[label]
    model = NaiveBayes(smoothing=SMOOTHING, weightCol="weight").fit(
        training.withColumns({"label": label, "weight": weight})
    )
    predicted = lit(charsets)[col("prediction").cast("int")]
    return model.transform(dataset).select(
        "file_id", "split", predicted.alias("predicted_charset")
    )
