"""Byte-level interpolated modified Kneser-Ney model, estimated and queried with Spark joins.

The formulas follow Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1999. Each n-gram is packed into an integer as a leading 1 followed by its bytes, so its
context is ``gram >> 8`` and n-grams of all lengths share one table. N-gram tables are never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    least,
    lit,
    shiftright,
    struct,
)

from saldo.llm.corpus import materialize_table
from saldo.session import Materializer

MAX_ORDER = 7

# The model can predict every byte except the beginning-of-text marker.
NUM_SYMBOLS = 255

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# N-grams up to this length are broadcast: there are at most 65,536 of each length.
BROADCAST_ORDER = 2


def _ngram_suffix(length: int) -> Column:
    """Return the last ``length`` bytes of ``gram`` as a packed n-gram."""
    leading_bit = 1 << 8 * length
    return col("gram").bitwiseAND(leading_bit - 1).bitwiseOR(leading_bit)


def _get_distinct_suffixes(ngrams: DataFrame, lengths: range) -> DataFrame:
    """Return the distinct n-gram suffixes of the given ``lengths`` as ``(length, gram)``."""
    suffixes = [
        struct(lit(n).alias("length"), _ngram_suffix(n).alias("gram")) for n in lengths
    ]
    return ngrams.select(inline(array(*suffixes))).distinct()


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """An n-gram language model with interpolated modified Kneser-Ney smoothing.

    ``P(byte | context) = share + backoff * P(byte | context[1:])``, where ``table`` stores each
    observed ``gram`` with its discounted probability ``share`` and its context's ``backoff`` weight.
    """

    order: int
    table: DataFrame

    @classmethod
    def estimate(
        cls, counts: DataFrame, order: int, materialize: Materializer
    ) -> KneserNey:
        """Fit to the highest-order ``(gram, count)`` rows. Empty input gives a uniform model."""
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(
                f"order must lie between 2 and {MAX_ORDER}, not at {order}"
            )
        highest_order_counts = materialize(counts).withColumn("length", lit(order))
        # Lower-order n-grams use continuation counts: the number of distinct preceding bytes.
        leading_bit = "shiftleft(1L, 8 * (length - 1))"
        continuation_counts = (
            _get_distinct_suffixes(highest_order_counts, range(2, order + 1))
            .selectExpr(
                "length - 1 AS length",
                f"gram & ({leading_bit} - 1) | {leading_bit} AS gram",
            )
            .groupBy("length", "gram")
            .count()
        )
        ngrams = materialize(highest_order_counts.unionByName(continuation_counts))

        counts_of_counts = (
            ngrams.filter("count <= 4")
            .groupBy("length", "count")
            .agg(F.count("*"))
            .collect()
        )
        discounts_by_length = [
            list(
                estimate_discounts(
                    {
                        count: n
                        for ngram_length, count, n in counts_of_counts
                        if ngram_length == length
                    }
                )
            )
            for length in range(order + 1)
        ]
        discount = lit(discounts_by_length)[col("length")][
            least("count", lit(3)).cast("int") - 1
        ]
        # No skew risk: a context has at most 256 rows, regardless of its frequency.
        context_window = Window.partitionBy(shiftright("gram", 8))
        context_total = F.sum("count").over(context_window)
        table = ngrams.select(
            "gram",
            ((col("count") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
        return cls(order, materialize_table(table, "language-model"))

    def probabilities(self, ngrams: DataFrame, materialize: Materializer) -> DataFrame:
        """Return ``(gram, probability)`` for each distinct highest-order n-gram.

        ``probability`` is the conditional probability of the last byte given its context.
        """
        suffixes = _get_distinct_suffixes(
            ngrams.select("gram").distinct(), range(1, self.order + 1)
        )
        context = shiftright("gram", 8).alias("context")
        backoffs = self.table.groupBy(context).agg(F.max("backoff").alias("backoff"))
        terms = materialize(
            suffixes.join(self.table.select("gram", "share"), "gram", "left")
            .select("*", context)
            .join(backoffs, "context", "left")
            .fillna({"share": 0.0, "backoff": 1.0})
        )

        def get_terms(length: int) -> DataFrame:
            return terms.filter(col("length") == length).select(
                "gram", "share", "backoff"
            )

        scored = get_terms(self.order).toDF("gram", "gathered", "weight")
        for length in range(self.order - 1, 0, -1):
            lower_order_terms = get_terms(length).withColumnRenamed("gram", "ending")
            if length <= BROADCAST_ORDER:
                lower_order_terms = broadcast(lower_order_terms)
            scored = scored.join(
                lower_order_terms, _ngram_suffix(length) == col("ending")
            ).selectExpr(
                "gram",
                "gathered + weight * share AS gathered",
                "weight * backoff AS weight",
            )
        return scored.selectExpr(
            "gram", f"gathered + weight / {NUM_SYMBOLS} AS probability"
        )
