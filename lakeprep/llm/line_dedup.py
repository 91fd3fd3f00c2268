"""Removal of lines that spread over many sites.

A HyperLogLog sketch for each line hash estimates on how many distinct sites the line stands;
sketches merge in the aggregation, so a line of any frequency is cheap.  Where an estimate is
near the threshold, the sites of the line are counted exactly.  The document with the smallest id
keeps its copy, so no passage is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.common import temporary_name, written

MIN_SITES = 3
MIN_WORDS = 5
#: Scripts without spaces between words; so many of their characters count as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}]"
CHARS_A_WORD = 3
SKETCH_BITS = 9
#: Relative error of a sketch; the band counted exactly reaches three errors to each side.
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def line_key(line: Column) -> Column:
    """64-bit hash of a line without edge blanks."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def long_enough(line: Column, min_words: int) -> Column:
    spaced = line.rlike(r"\A\s*+(?:\S++\s++){%d}\S" % (min_words - 1))
    return spaced | line.rlike(rf"\A(?:[^{UNSPACED}]*+{UNSPACED}){{{min_words * CHARS_A_WORD}}}")


def lines_of(docs: DataFrame, doc_id: str, text: str, site: str, min_words: int) -> DataFrame:
    lines = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.split(text, "\n")).alias("line"),
    )
    hashed = lines.where(long_enough(F.col("line"), min_words)).select("doc_id", "site", line_key(F.col("line")).alias("line"))
    return written(hashed, "line-hashes")


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, with the id of the document that keeps them."""
    estimated = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("keeper"),
    )
    low, high = min_sites * (1 - 3 * SKETCH_ERROR), min_sites * (1 + 3 * SKETCH_ERROR)
    candidates = written(estimated.where(F.col("sites") >= low), "line-spread")
    sure = candidates.where(F.col("sites") > high)
    near = candidates.where(F.col("sites") <= high)
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    return sure.select("line", "keeper").unionByName(near.join(exact, "line", "left_semi").select("line", "keeper"))


def remove_spread_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_words: int = MIN_WORDS,
    removed: str | None = None,
) -> DataFrame:
    """``docs`` without the lines of at least ``min_words`` words that stand on at least
    ``min_sites`` distinct sites, but for the copies in the document with the smallest id.

    In scripts without spaces three characters count as a word.  Every row stays, if need be with an
    empty text.  Lines are compared without edge blanks, and very long texts and lines as a whole.
    A NULL site counts as one site of its own; NULL texts stay NULL.  Rows with one id share its
    copies; rows without an id keep none.  All columns stay; ``removed`` names one more for the
    number of lines taken out.  An empty table gives an empty table.
    """
    lines = lines_of(docs, doc_id, text, site, min_words)
    spread = written(spread_lines(lines, min_sites), "spread-lines")
    drop, key = temporary_name("drop"), temporary_name("key")
    by_document = (
        lines.select("doc_id", "line")
        .join(spread, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")) | F.col("keeper").isNull())
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set("line").alias(drop))
    )
    joined = docs.join(by_document.hint("merge"), docs[doc_id].eqNullSafe(F.col(key)), "left")
    all_lines = F.split(F.col(text), "\n")
    kept = F.filter(all_lines, lambda line: ~(long_enough(line, min_words) & F.array_contains(F.col(drop), line_key(line))))
    changed = F.when(F.col(drop).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    taken = F.when(F.col(drop).isNull() | F.col(text).isNull(), 0).otherwise(F.size(all_lines) - F.size(kept))
    columns = [changed.alias(text) if c == text else docs[c] for c in docs.columns if c != removed]
    return joined.select(*columns, *([taken.cast("long").alias(removed)] if removed else []))
