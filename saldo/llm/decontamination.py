"""Finding and removing benchmark passages in training text, with built-in functions only.

Texts are compared by words: runs of ASCII letters and digits and of any non-ASCII characters, with
A to Z lower-cased. A *window* is ``size`` consecutive words of a benchmark item, or the whole of a
shorter item that has words. Every word of a document inside an occurrence of a window is *hit*.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from saldo.llm.corpus import (
    materialize_table,
    index_range,
    row_key,
    sanitized_text,
    join_document_results,
    replace_document_text,
    remove_at_indices,
)

# The ASCII characters other than letters and digits. Listed one by one, they become a lookup table
# in a Java pattern; as ranges they become a chain of tests, which is several times slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# The most that is broadcast, and what a hash table needs per entry beside the entry's own text.
MAX_BROADCAST_BYTES = 256 << 20
ENTRY_BYTES = 48

# The most words that are hashed at every place of a text, to see whether a window may start there.
PREFIX_WORDS = 4

# The most that a window adds to the table of openings: an entry with a list of one length.
PREFIX_ENTRY_BYTES = ENTRY_BYTES + 32


def _extract_words() -> Column:
    text = sanitized_text()
    # On a text of nothing but ASCII, lower does the same as translate and is far faster.
    lowered = when(F.length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")


def build_benchmark_windows(
    benchmark: DataFrame, size: int = WINDOW_WORDS
) -> DataFrame:
    """The distinct windows of ``(item_id, text)`` rows, as ``(window, item_ids)``."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _extract_words()
    )
    length = least(F.size("words"), lit(size))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", explode(index_range(F.size("words") - length + 1)))
        .groupBy(F.slice("words", col("start") + 1, length).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, lengths: list[int], broadcast: bool
) -> DataFrame:
    """``(key, start, window)`` for the documents' runs of words that could be among ``windows``.

    Short items make windows of many ``lengths``. A broadcast table tells which of them can follow
    the first few words, so each place is looked up once. Without it every length is tried, since a
    shuffled lookup would carry a text's words along with each of its places.
    """
    shortest = min(lengths, default=1)

    def opening(words: str, start: Column | int) -> Column:
        steps = range(min(shortest, PREFIX_WORDS))
        return xxhash64(*(col(words)[start + step] for step in steps))

    start, size = col("start"), F.size("words")
    starts = docs.select(row_key(), _extract_words()).withColumn(
        "start", explode(index_range(size - shortest + 1))
    )
    if broadcast:
        openings = windows.groupBy(opening("window", 0).alias("opening")).agg(
            collect_set(F.size("window")).alias("lengths")
        )
        starts = starts.join(
            F.broadcast(openings), opening("words", start) == col("opening")
        )
    else:
        starts = starts.withColumn("lengths", lit(lengths).cast("array<int>"))
    return (
        starts.withColumn("length", explode("lengths"))
        .filter(start + col("length") <= size)
        .select("key", "start", F.slice("words", start + 1, "length").alias("window"))
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, size: int, broadcast_bytes: int
) -> DataFrame:
    """``(key, hit_words, item_ids)`` for the documents in which some window occurs."""
    windows = materialize_table(
        build_benchmark_windows(benchmark, size), "benchmark-windows"
    )
    held = concat("window", "item_ids")
    count, text_bytes, lengths = windows.agg(
        F.count("*"),
        F.sum(octet_length(concat_ws("", held)) + 16 * F.size(held)),
        collect_set(F.size("window")),
    ).first()
    hashes = windows.select(xxhash64("window").alias("hash"))
    scanned = _find_candidate_windows(
        docs, windows, lengths, count * PREFIX_ENTRY_BYTES <= broadcast_bytes
    )
    if count * ENTRY_BYTES <= broadcast_bytes:
        hashes = F.broadcast(hashes)
    if count * ENTRY_BYTES + (text_bytes or 0) <= broadcast_bytes:
        windows = F.broadcast(windows)

    likely = scanned.join(hashes, xxhash64("window") == col("hash"), "semi")
    # A window that a text repeats is verified once.
    grouped = likely.groupBy("key", "window").agg(collect_set("start").alias("starts"))
    covered = transform(
        "starts", lambda start: sequence(start, start + F.size("window") - 1)
    )

    def united(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    return (
        grouped.join(windows, "window")
        .groupBy("key")
        .agg(
            united(array_distinct(flatten(covered))).alias("hit_words"),
            united(col("item_ids")).alias("item_ids"),
        )
    )


def _is_contaminated(n_hit: Column, n_words: Column, percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, n_words, n_hit, hit_words, item_ids, contaminated)`` for every row of ``docs``.

    ``hit_words`` are 0-based places, and ``item_ids`` the items found, as sorted strings. A
    document is contaminated if at least ``percent`` of its words, and at least one, are hit.

    Every run of words that opens like a window is looked up in a broadcast set of the benchmark's
    hashes, and only what is found there is compared word by word. A side over ``broadcast_bytes``
    is shuffled, with the same result.

    A null text, in either table, has no words. An item with a null id hits words but is not
    listed, and a repeated id is listed once. Repeated documents and null ids each get their row,
    other columns are ignored, and an empty benchmark hits nothing.
    """
    n_words = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_words")
    )
    hit_words = coalesce("hit_words", array())
    n_hit = F.size(hit_words).cast("bigint")
    return (
        docs.select(row_key(), n_words)
        .join(
            _find_benchmark_hits(docs, benchmark, size, broadcast_bytes), "key", "left"
        )
        .select(
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            hit_words.alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
            _is_contaminated(n_hit, col("n_words"), percent).alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    percent: float | None = CONTAMINATION_THRESHOLD_PERCENT,
    cut_spans: bool = False,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that :func:`contamination` flags.

    With ``cut_spans``, the remaining texts also lose their hit words, each with the separators
    that follow it. A ``percent`` of ``None`` drops no document. Null texts stay as they are.
    """
    rows = join_document_results(
        docs, _find_benchmark_hits(docs, benchmark, size, broadcast_bytes)
    )
    text = make_valid_utf8("document.text")
    is_hit = col("hit_words").isNotNull()
    if percent is not None:
        n_hit = F.size("hit_words")
        n_words = regexp_count(text, lit(WORD_PATTERN))
        flagged = _is_contaminated(
            n_hit.cast("bigint"), n_words.cast("bigint"), percent
        )
        rows = rows.filter(when(is_hit, ~flagged).otherwise(True))
    if not cut_spans:
        return rows.select("document.*")
    opening = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    pieces = regexp_extract_all(text, lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)
    remaining = concat_ws("", opening, remove_at_indices(pieces, col("hit_words")))
    return replace_document_text(rows, when(is_hit, remaining))
