"""Jobs of this package over a data set's tables.

Each takes the session and the data set's folder, runs one operator over its
whole table with production settings, and returns one row per document or page
with the digests that make a result comparable."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.llm import bpe, code_compression, exact_dedup, fingerprints, jaccard_join, minhash, source_mixing, suffix_dedup, token_lengths, toxicity, url_filter, warc, whitening
from hostpulse.llm.vectors import fixed_point
from hostpulse.plans.tables import read_table
from hostpulse.sinks import storage

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def word_tokenizer(folder: str | None = None) -> str:
    """Definition of the word-level BPE tokenizer in ``folder``, which defaults to
    that named by ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def cycled_weights(documents: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in the order of their names."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return documents.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place % 3 + 1).cast("int")))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def toxicity_classifier(documents: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    learnable = ~held_out(F.col("doc_id"))
    return toxicity.fit(documents.where(learnable), labels.where(learnable))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are linked by texts that are three quarters alike."""
    return jaccard_join.similar_components(read_table(spark, tables_dir, "documents"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    documents = read_table(spark, tables_dir, "documents")
    mixed = source_mixing.mix_sources(documents, cycled_weights(documents))
    return mixed.select("doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"), "target", (F.col("words") * F.col("copies")).alias("taken"))


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the encoded and the decoded text."""
    definition = word_tokenizer()
    decoded = bpe.decode_documents(bpe.encode_documents(read_table(spark, tables_dir, "documents"), definition), definition)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def fingerprint_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all texts, compared with an edited copy and a neighbour, and
    how many others lie near each."""
    return fingerprints.count_near(fingerprints.compare_with_next(read_table(spark, tables_dir, "documents")))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings that occur elsewhere."""
    left = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens left at every context limit."""
    return token_lengths.length_histogram(read_table(spark, tables_dir, "documents"), word_tokenizer())


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the fifth that no label was learned from
    marked as held out."""
    documents = read_table(spark, tables_dir, "documents")
    scores = toxicity.score_documents(documents, toxicity_classifier(documents, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists what these hold."""
    path = storage.fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False).where("problem is null")
    page = lambda urn: F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by written and by mined rules."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of all embeddings along their leading components, with variance 1."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), offset=100_000).alias("vector"))
    return whitening.whiten(vectors)


def compressed_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error that each one and each
    label bears."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", fixed_point(F.col("embedding")).alias("vector"))
    codes = code_compression.with_label_errors(code_compression.compress(vectors))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies by four fifths, and which of each group stays."""
    return minhash.near_copies(read_table(spark, tables_dir, "documents"))
