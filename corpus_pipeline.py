"""From raw documents to token ids: the steps that make a training corpus.

Each stage takes the documents its predecessor kept and returns them with their own columns; the last
one adds the token ids and the text that these decode to.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import decontamination, jaccard_join, language, line_dedup, sentence_pieces
from lakeprep.llm.common import read_table, temporary_name, written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus declares."""
    names = {out: temporary_name(out) for out in ("language", "confidence", "accepted")}
    return language.identify_languages(docs, **names).where(F.col(names["accepted"])).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand on several sites, and documents of which nothing else is left."""
    removed = temporary_name("removed")
    cleaned = line_dedup.remove_spread_lines(docs, removed=removed)
    emptied = (F.col(removed) > 0) & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"\S")
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.where(~emptied).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = temporary_name("leaks")
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), leaks=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again."""
    return sentence_pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("languages", known_languages),
    ("lines", own_lines),
    ("near duplicates", distinct_documents),
    ("benchmarks", unseen_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    return reduce(
        lambda docs, stage: written(stage[1](spark, docs, sf_dir), "corpus"),
        STAGES,
        read_table(spark, sf_dir, "documents"),
    )
