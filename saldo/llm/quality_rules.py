"""Judging documents by fixed and learned rules over their statistics, with built-in functions only.

A word is a run of characters other than ASCII white space. All statistics are computed inside the
document's own row, so no text is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from saldo.llm.corpus import (
    deduplicate_labels,
    document_id,
    let,
    index_range,
    sanitized_text,
)
from saldo.llm.decision_list import DecisionList, learn_decision_list
from saldo.session import work_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# What the learned rules may test: each a count divided by another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose ``key``, by which they sort first, another entry has too."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return let(sort_array(entries), twins)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has at least twice."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    # Sorting numbers, a hash above a place, is cheap and leaves few windows to compare as text.
    hashed = transform(
        index_range(size(words) - REPEAT_WINDOW + 1),
        lambda start: shiftleft(xxhash64(*window(start)), 32) + start,
    )
    suspects = transform(
        _find_duplicate_entries(hashed, lambda entry: shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    spelled = transform(
        suspects,
        lambda start: struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("at")
        ),
    )
    covered = transform(
        _find_duplicate_entries(spelled, lambda entry: entry["text"]),
        lambda entry: sequence(entry["at"], entry["at"] + REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(covered)))


def _count_matching_characters(kind: str) -> Column:
    return length(regexp_replace("text", f"[^{kind}]+", ""))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the ``RATIOS`` for every row, over its whole text.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words inside three-word windows that occur more than once. A null or empty text has 0
    throughout. Repeated rows and null ids each get their row, and other columns are ignored.
    """
    parts = docs.select(document_id(), sanitized_text()).select(
        "*",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matching_characters(SYMBOLS),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": _count_matching_characters(r"\p{Lu}"),
        "n_digits": _count_matching_characters("0-9"),
    }
    counted = parts.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )
    return counted.withColumns(
        {
            name: col(part) / greatest(whole, lit(1))
            for name, (part, whole) in RATIOS.items()
        }
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn which documents have ``quality`` 0, from all labelled ones that pass the base rules.

    Null labels and null ids are skipped, and a repeated label counts once. Without poor examples
    there are no rules.
    """
    examples = statistics.filter(~_fails_base_rules()).join(
        deduplicate_labels(labels, "quality"), "doc_id"
    )
    with work_tables(statistics.sparkSession) as store:
        stored = store(examples.select(*RATIOS, "quality"))
        return learn_decision_list(stored, list(RATIOS), col("quality") == 0)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by``, the first learned rule that holds.

    The base rules fail a text of under 50 words, or with over half of its words in repeats.
    """
    return statistics.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rules.first_match().isNull(),
            "rejected_by": rules.first_match(),
        }
    )
