"""From raw documents to token ids: the stages of the training corpus.

Each stage takes the session, the documents that its predecessor kept and the
data set's folder. All but the last return documents with their columns; every
result is written as Parquet and read again before the next stage starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.llm import bpe, exact_dedup, jaccard_join, source_mixing, toxicity
from hostpulse.llm.jobs import cycled_weights, toxicity_classifier, word_tokenizer
from hostpulse.llm.staging import stage
from hostpulse.plans.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity_classifier(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are three quarters alike."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return source_mixing.repeat_copies(source_mixing.mix_sources(docs, cycled_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
