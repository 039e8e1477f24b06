"""Removal of boilerplate: lines that are spread over many different sites.

A line's spread is estimated with a HyperLogLog sketch of its sites. Sketches are built where the lines are read and
merged by the aggregation, so a line on every page of the web costs one small sketch per task. Only lines whose
estimate is too near the threshold to be trusted have their sites counted exactly.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barvault.llm.copies import cluster_similar_texts, minhash
from barvault.llm.joins import skew_safe_join, row_key, join_doc_results
from barvault.scratch import materialize

_PADDING = " \t\r\v\f"

# An estimate within this many standard errors of the threshold is checked.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 12,
    *,
    spare_copies: bool = False
) -> DataFrame:
    """``docs`` with every line taken out of ``text`` that stands on at least ``min_sites`` different sites.

    Adds ``n_lines`` and ``n_removed``, replacing columns of those names; other columns pass through. Lines end at a
    line feed and are compared, without the white space around them, by a 64-bit hash. Blank lines always stay.
    A sketch has ``2 ** sketch_bits`` registers.

    With ``spare_copies`` a line must also stand in ``min_sites`` unrelated texts, where a text and all its exact and
    near copies count as one. A widely copied document of any length then keeps its body and still loses its footer.

    Every row is returned, with an empty text if nothing is left. A null text stays null and has no lines. A null site
    adds nothing to a line's spread, but its documents are cleaned too. Repeated rows, and lines repeated within a
    site, count once. Long texts are handled whole, and an empty table stays empty.
    """
    lines = materialize(
        docs.select(
            row_key(), when(col(site).isNotNull(), xxhash64(site)).alias("site"), "text"
        )
        .select(
            "row_key", "site", posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .withColumn("line", btrim("line", lit(_PADDING)))
        .select(
            "row_key",
            "site",
            "number",
            when(col("line") != "", xxhash64("line")).alias("line"),
        )
    ).dropna(subset=["line"])
    boilerplate = find_frequent_lines(lines, min_sites, sketch_bits)
    if spare_copies:
        boilerplate = _filter_by_cluster_count(
            docs, lines, boilerplate, min_sites, sketch_bits
        )
    found = skew_safe_join(lines, boilerplate, ["line"], "row_key", "inner")
    cuts = materialize(
        found.groupBy("row_key").agg(collect_set("number").alias("cuts"))
    )

    split = join_doc_results(docs, cuts).withColumn("lines", F.split("doc.text", "\n"))
    kept_numbers = array_except(sequence(lit(0), array_size("lines") - 1), "cuts")
    kept = array_join(
        transform(kept_numbers, lambda number: get("lines", number)), "\n"
    )
    outcome = {
        "text": when(col("cuts").isNull(), col("doc.text")).otherwise(kept),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_removed": coalesce(array_size("cuts"), lit(0)).cast("long"),
    }
    # Behind a generator, these cannot be copied into a later filter, where a text would be split anew for each line.
    computed = inline(array(struct(*outcome.values()))).alias(*outcome)
    cleaned = reduce(
        lambda doc, name: doc.withField(name, col(name)), outcome, col("doc")
    )
    return split.select("doc", computed).select(cleaned.alias("doc")).select("doc.*")


def _filter_by_cluster_count(
    docs: DataFrame,
    lines: DataFrame,
    candidates: DataFrame,
    min_texts: int,
    sketch_bits: int,
) -> DataFrame:
    """Those of the ``candidates`` that stand in at least ``min_texts`` different families of copies."""
    held = skew_safe_join(lines, candidates, ["line"], "row_key", "inner")
    held = materialize(held.select("row_key.text_hash", "line").distinct())
    # Signatures are made where the texts are read, so that no text is shuffled.
    signed = materialize(
        docs.select(
            xxhash64("text").alias("text_hash"), minhash(col("text")).alias("signature")
        )
    )
    holders = materialize(
        signed.distinct().join(held.hint("merge"), "text_hash", "semi")
    )
    by_family = held.join(
        cluster_similar_texts(holders).hint("merge"), "text_hash", "left"
    ).select(
        col("text_hash").alias("row_key"),
        coalesce("family", "text_hash").alias("site"),
        "line",
    )
    return find_frequent_lines(materialize(by_family), min_texts, sketch_bits)


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """The values of ``line`` that occur with at least ``min_sites`` different values of ``site``."""
    if min_sites < 2:
        raise ValueError("boilerplate takes at least two sites")
    lines = lines.dropna(subset=["site"])
    margin = _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2) * min_sites + 0.9
    estimates = materialize(
        lines.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(col("sites") >= min_sites - margin)
    )
    certain = col("sites") > min_sites + margin
    confirmed = (
        skew_safe_join(
            lines,
            estimates.filter(~certain).select("line"),
            ["line"],
            "row_key",
            "inner",
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(estimates.filter(certain).unionByName(confirmed).select("line"))
