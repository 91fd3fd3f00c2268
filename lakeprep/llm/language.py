"""Language of texts from several kinds of evidence, joined by Bayes' rule.

The text gives likelihoods under letter-trigram models trained on rows that declare a language.
The declared language and the host of the address add to them.  What is usual on a host comes from
counts of all its texts, smoothed towards its address suffix and that towards all texts, so a rare
host says little by itself; a text's own vote is left out of its host's counts.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import temporary_name, written

ship_with_functions(sys.modules[__name__])

BUCKETS = 1 << 14
TRAINING_ROWS = 2000  # about so many distinct texts of each declared language train its model
EVIDENCE = 60.0  # a long text counts as so many independent trigrams
DECLARED_TRUST = 0.9
SMOOTHING = 20.0
MIN_CONFIDENCE = 0.5
UNKNOWN = "und"
UNKNOWN_PRIOR = 0.01


def trigram_buckets(text: str) -> np.ndarray:
    """Hashed trigrams of the letters of a text; everything between words counts as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xC0) & (codes < 0x2000) & (codes != 0xD7) & (codes != 0xF7) | (codes >= 0x2C00)
    padded = np.concatenate([[np.uint32(32)], np.where(letter, codes, np.uint32(32)), [np.uint32(32)]])
    kept = padded[np.concatenate([[True], (padded[1:] != 32) | (padded[:-1] != 32)])]
    if len(kept) < 3:
        return np.empty(0, np.int64)
    mixed = (kept[:-2] * np.uint32(0x9E3779B1) ^ kept[1:-1]) * np.uint32(0x85EBCA77) ^ kept[2:]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(18)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """``table``: log probability of each trigram bucket, a column for each language and at last a
    uniform one, which stands for all other languages."""

    languages: tuple[str, ...]
    table: np.ndarray

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        buckets = trigram_buckets(text or "")
        if not len(buckets):
            return np.zeros(len(self.languages) + 1)
        mean = np.bincount(buckets, minlength=BUCKETS) @ self.table / len(buckets)
        return mean * (len(buckets) * EVIDENCE / (len(buckets) + EVIDENCE))


def train(docs: DataFrame, text: str, declared: str, rows: int = TRAINING_ROWS) -> TextModel:
    """Fit the trigram models on about ``rows`` distinct texts of each declared language, chosen by hash."""
    labelled = docs.select(F.col(text).alias("text"), declared_language(F.col(declared)).alias("language"))
    labelled = labelled.where("language is not null and text is not null")
    sizes = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return TextModel((), np.full((BUCKETS, 1), -np.log(BUCKETS)))
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows / n)))), F.col("language"))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for content, language in zip(batch.column("text"), batch.column("language").to_pylist(), strict=True):
                counts = np.bincount(trigram_buckets(content.as_py()), minlength=BUCKETS)
                totals[language] = totals.get(language, 0) + counts
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(used), "bucket": used, "n": counts[used]})

    found = chosen.mapInArrow(count, "language string, bucket long, n long")
    languages = tuple(sorted(sizes))
    counts = np.zeros((BUCKETS, len(languages) + 1))
    # At most one number for each language and bucket reaches the driver.
    for r in found.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["bucket"], languages.index(r["language"])] = r["n"]
    smoothed = counts + 0.1
    return TextModel(languages, np.log(smoothed / smoothed.sum(axis=0)))


def declared_language(tag: Column) -> Column:
    """Primary part of a language tag: "pt-BR" gives "pt"; NULL if it isn't one."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))


def host_of(address: Column) -> Column:
    """Host of a URL, or the whole address if it isn't one; NULL gives an empty host."""
    plain = F.lower(F.coalesce(address.cast("string"), F.lit("")))
    return F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1)


def suffix_of(host: Column) -> Column:
    """Last label of a host with several; else empty."""
    return F.regexp_extract(host, r"\.([^.]+)\.?$", 1)


def host_counts(votes: DataFrame, languages: int) -> tuple[DataFrame, list[int]]:
    """Texts by language for each host and its suffix, and for all texts."""
    counted = written(votes.groupBy("host", "vote").agg(F.count("*").alias("n")), "host-languages")

    def by_language(name: str) -> Column:
        return F.array(*(F.sum(F.when(F.col("vote") == i, F.col("n")).otherwise(0)) for i in range(languages))).alias(name)

    hosts = counted.groupBy("host").agg(by_language("host_votes")).withColumn("suffix", suffix_of(F.col("host")))
    suffixes = counted.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(by_language("suffix_votes"))
    total = counted.agg(by_language("all_votes")).first()["all_votes"]
    return written(hosts.join(suffixes, "suffix").drop("suffix"), "host-priors"), [n or 0 for n in total]


def identify_languages(
    docs: DataFrame,
    text: str = "text",
    declared: str = "lang",
    address: str = "source",
    language: str = "language",
    confidence: str = "confidence",
    accepted: str = "accepted",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Add the most probable language of each row, its probability, and whether the row is accepted.

    Rejected are texts that fit no trained language better than chance (``und``) and those whose
    language stays below ``MIN_CONFIDENCE``.  NULL and empty texts, or texts without letters, are judged
    by the other evidence alone; so are rows without a declared language or address by the rest.
    Without any labelled text nothing can be told, and all rows are accepted as ``und`` with
    probability 0.  Very long texts are read whole, and of equally probable languages the first by name
    is taken.  Repeated rows are judged alike; other columns stay, and columns of the result's
    names are replaced.  An empty table gives an empty table.
    """
    model = train(docs, text, declared, training_rows)
    if not model.languages:
        plain = docs.withColumn(language, F.lit(UNKNOWN)).withColumn(confidence, F.lit(0.0))
        return plain.withColumn(accepted, F.lit(True))
    names = [*model.languages, UNKNOWN]

    @F.arrow_udf("int")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([int(np.argmax(model.log_likelihoods(t.as_py()))) for t in texts], pa.int32())

    has_letters = F.col(text).rlike(r"\p{L}")
    votes = docs.where(has_letters).select(host_of(F.col(address)).alias("host"), vote(F.col(text)).alias("vote"))
    priors, total = host_counts(votes, len(names))
    everywhere = (np.array(total) + 1.0) / (sum(total) + len(names))

    def smoothed(counts: np.ndarray, towards: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING * towards) / (counts.sum() + SMOOTHING)

    @F.arrow_udf("struct<language:string,confidence:double>")
    def fuse(texts: pa.Array, tags: pa.Array, on_host: pa.Array, on_suffix: pa.Array) -> pa.Array:
        found, sure = [], []
        for content, tag, host, suffix in zip(texts, tags.to_pylist(), on_host.to_pylist(), on_suffix.to_pylist(), strict=True):
            score = model.log_likelihoods(content.as_py())
            own = np.zeros(len(names))
            if score.any():
                own[np.argmax(score)] = 1
            near = smoothed(np.maximum(np.array(suffix or own) - own, 0), everywhere)
            prior = smoothed(np.maximum(np.array(host or own) - own, 0), near)
            prior[-1] = UNKNOWN_PRIOR
            score = score + np.log(prior)
            if tag in model.languages:
                other = (1 - DECLARED_TRUST) / len(model.languages)
                score = score + np.log([DECLARED_TRUST if n == tag else other for n in names])
            chance = np.exp(score - score.max())
            best = int(np.argmax(chance))
            found.append(names[best])
            sure.append(float(chance[best] / chance.sum()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())], ["language", "confidence"])

    host, key, result = (temporary_name(n) for n in ("host", "key", "result"))
    on_host, on_suffix = temporary_name("on_host"), temporary_name("on_suffix")
    known = priors.select(F.col("host").alias(key), F.col("host_votes").alias(on_host), F.col("suffix_votes").alias(on_suffix))
    joined = docs.withColumn(host, host_of(F.col(address))).join(known, F.col(host) == F.col(key), "left")
    fused = joined.withColumn(result, fuse(F.col(text), declared_language(F.col(declared)), F.col(on_host), F.col(on_suffix)))
    out = {language: F.col(result)["language"], confidence: F.col(result)["confidence"]}
    out[accepted] = (out[language] != UNKNOWN) & (out[confidence] >= MIN_CONFIDENCE)
    return fused.select(*(c for c in docs.columns if c not in out), *(value.alias(name) for name, value in out.items()))
