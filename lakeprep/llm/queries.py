"""The text operators applied to the tables of a folder, one function a query."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    pair_encoding,
    personal_data,
    repetition,
    sentence_pieces,
    token_counts,
    warc,
)
from lakeprep.llm.common import read_table

CONTEXT_TOKENS = 2048


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_piece_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text for each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = sentence_pieces.encode_and_decode(docs, model_path or vocabulary_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep decision for each document."""
    scored = repetition.score_repetition(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*first, *(c for c in scored.columns if c not in first))


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context window."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.with_token_counts(docs, vocabulary_path or vocabulary_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in each document, with a digest of the basic kinds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document, and the licence sentences found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licences(docs).select("doc_id", "licences", "sentence_ids")


def documents_without_spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that stand on several sites."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_spread_lines(docs, removed="n_removed_lines")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back, and list the record of each page."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html")
    records = warc.read_archives(archives)
    return records.select(
        warc.page_of_urn(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of_urn(F.col("refers_to")).cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, how sure it is, and whether the document is accepted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return language.identify_languages(docs).select("doc_id", "language", "confidence", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the edit distance and place of each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumn("item_id", F.col("item_id").cast("long"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: those linked by at least 85 % common runs of four words, directly or
    over others, share a component."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, min_percent=85)


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for learning to fill gaps, with digests of the moved and the restored text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    restored = fill_in_middle.restore_texts(fill_in_middle.move_middles(docs))
    return restored.select(
        "doc_id",
        "moved.n",
        "moved.form",
        "moved.prefix_chars",
        "moved.middle_chars",
        F.sha2("moved.output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def pair_encoding_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text for each document."""
    vocabulary = pair_encoding.read_vocabulary(vocabulary_path or vocabulary_file("word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = pair_encoding.decode_ids(pair_encoding.encode_texts(docs, vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
