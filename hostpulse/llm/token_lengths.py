"""Token totals of a corpus for every context limit, from an exact histogram.

Documents are counted by encoded length. Sums from the longest length downwards
then tell, for any limit, how many documents exceed it and how many tokens are
left when each text is cut there. The histogram has one row per length, so its
size follows the longest text and not the number of documents.

Defined results: a null text has no tokens; an empty table has no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.bpe import encode_documents


def length_histogram(documents: DataFrame, definition: str) -> DataFrame:
    """For each occurring length: ``n_tokens``, ``documents``, ``at_least`` (texts
    of that length or more), ``total_tokens`` of all shorter and equal texts,
    ``truncated_tokens`` when the limit is that length, and ``quantile``."""
    counts = encode_documents(documents, definition).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens"))
    shorter = Window.orderBy("n_tokens")
    tokens = F.col("n_tokens") * F.col("documents")
    sums = counts.withColumn("at_least", F.sum("documents").over(longer)).withColumn("total_tokens", F.sum(tokens).over(shorter))
    left = F.col("total_tokens") + (F.col("at_least") - F.col("documents")) * F.col("n_tokens")
    upto = F.sum("documents").over(shorter)
    everything = F.sum("documents").over(Window.partitionBy())
    return sums.withColumn("truncated_tokens", left).withColumn("quantile", upto / everything)


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens left when every text is cut at ``limit``, which may lie
    between two lengths, and the texts that were cut."""
    kept = F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents"))
    cut = F.sum(F.when(F.col("n_tokens") > limit, F.col("documents")).otherwise(0))
    return histogram.agg(F.coalesce(kept, F.lit(0)).alias("tokens"), F.coalesce(cut, F.lit(0)).alias("cut_documents"))
