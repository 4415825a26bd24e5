"""Removing the lines that many different sites share, with built-in functions only.

A line that one site repeats may be that site's content; a line on many sites is a banner, licence
or footer. Each line's sites are counted by a HyperLogLog sketch, which has a fixed size and merges
map-side, so a line on a third of all pages costs no more than another. Only the lines whose
estimate is too near the threshold to decide are counted exactly.

An article that many sites mirror is on many sites too, but cutting its lines would erase every
copy. A widespread line therefore goes only if it also stands in many different texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    split,
    unhex,
    when,
    xxhash64,
)

from saldo.llm.corpus import (
    materialize_table,
    row_key,
    sanitized_text,
    join_document_results,
    replace_document_text,
    remove_at_indices,
)
from saldo.operators.skew import join_salted
from saldo.session import work_tables

MIN_SITES = 10

# A sketch has 2**PRECISION registers and a relative standard error of 1.04 / sqrt(registers).
HLL_PRECISION = 10

# An estimate within this many standard errors of the threshold decides nothing.
ERROR_MARGIN_FACTOR = 6


def extract_site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """``(key, site, place, line_hash)`` for each line that is not blank, outer spaces aside."""
    lines = docs.select(
        row_key(),
        col(site).cast("string").alias("site"),
        posexplode(split(sanitized_text(), "\n")).alias("place", "line"),
    )
    content = btrim("line", lit(" \t\r\f\v"))
    line_hash = unhex(md5(content)).alias("line_hash")
    return lines.filter(content != "").select("key", "site", "place", line_hash)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, precision: int = HLL_PRECISION
) -> DataFrame:
    """``(line_hash, n_sites, exact)`` for the :func:`site_lines` on ``min_sites`` sites or more."""
    sited = lines.filter(col("site").isNotNull()).select("line_hash", "site")
    # The sketch would skip an empty string, but not its hash.
    sketch = hll_sketch_agg(xxhash64("site"), precision)
    estimates = sited.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("n_sites")
    )
    margin = 1 + min_sites * ERROR_MARGIN_FACTOR * 1.04 / 2 ** (precision / 2)
    n_sites = col("n_sites")
    possible = materialize_table(
        estimates.filter(n_sites >= min_sites - margin), "line-spread"
    )
    certain = n_sites > min_sites + margin
    counted = (
        join_salted(sited, possible.filter(~certain), ["line_hash"], "semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("exact"))
        .filter(n_sites >= min_sites)
    )
    return possible.filter(certain).withColumn("exact", lit(False)).unionByName(counted)


def _filter_by_document_frequency(lines: DataFrame, min_texts: int) -> DataFrame:
    """The occurrences of those ``lines`` that ``min_texts`` different texts or more have."""
    texts = lines.groupBy("line_hash").agg(
        count_distinct("key.text_hash").alias("n_texts")
    )
    return join_salted(
        lines, texts.filter(col("n_texts") >= min_texts), ["line_hash"], "semi"
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    precision: int = HLL_PRECISION,
    drop_emptied: bool = False,
    min_texts: int | None = None,
) -> DataFrame:
    """``docs``, with all their columns, without the lines that ``min_sites`` sites or more have.

    Such a line must also stand in ``min_texts`` different texts, by default as many as
    ``min_sites``, so a text that is merely mirrored stays whole. Lines end at ``\\n`` and are
    compared without their outer white space. Every occurrence goes, which leaves a text of nothing
    else blank; ``drop_emptied`` drops such rows. ``n_chars``, if present, follows the text.

    Blank lines, and null or empty texts, stay as they are. A null site counts as no site, though
    its documents are cleaned too. Repeated rows add no site and all stay, as do rows with a null
    id. An empty table stays empty.
    """
    with work_tables(docs.sparkSession) as store:
        lines = store(extract_site_lines(docs, site))
        shared = find_cross_site_lines(lines, min_sites, precision)
        found = store(join_salted(lines.drop("site"), shared, ["line_hash"], "semi"))
        found = _filter_by_document_frequency(
            found, min_sites if min_texts is None else min_texts
        )
        removed = found.groupBy("key").agg(collect_set("place").alias("removed"))
        rows = join_document_results(docs, materialize_table(removed, "boilerplate"))

    touched = col("removed").isNotNull()
    all_lines = split("document.text", "\n")
    if drop_emptied:
        filled = size(F.filter(all_lines, lambda line: line.rlike(r"\S")))
        rows = rows.filter(when(touched, filled > size("removed")).otherwise(True))
    remaining = array_join(remove_at_indices(all_lines, col("removed")), "\n")
    return replace_document_text(rows, when(touched, remaining))
