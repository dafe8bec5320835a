"""Exact deduplication of texts that differ in white space at most.

Frequent texts are found first, with Spark's Misra-Gries summary (``freqItems``):
every digest that more than ``support`` of the rows share is among its at most
``1 / support`` candidates. Those are counted exactly and their winners are
broadcast, so copies of a frequent text never meet in one task. All other
digests are grouped by an ordinary shuffle, where no group can be large.

Defined results: a null text counts as an empty one, and all empty texts are
equal. Of equal texts the longest original stays, then the smallest ``doc_id``
(null last). A repeated row is a copy too: exactly one of its rows stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.components import if_few
from hostpulse.llm.staging import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _digests(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.char_length(text).alias("n_chars"), text_digest(text).alias("digest"))
    return stage(rows.withColumn("row", F.monotonically_increasing_id()), "digests")


def _winner() -> Column:
    """The row of a group that stays."""
    rank = F.struct("n_chars", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    return F.max_by(F.struct("doc_id", "n_chars", "row"), rank)


def _frequent(rows: DataFrame, support: float) -> DataFrame:
    """Winner and size of each frequent group: ``1 / support`` rows at most."""
    candidates = rows.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    found = rows.join(F.broadcast(candidates), "digest").groupBy("digest")
    return stage(found.agg(_winner().alias("keep"), F.count("*").alias("group_size")), "frequent-digests")


def duplicate_groups(documents: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    text without white space."""
    rows = _digests(documents)
    frequent = _frequent(rows, support)
    copies = rows.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    first = group.orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"), "row")
    rest = (
        rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("place", F.row_number().over(first))
        .withColumn("keep_id", F.first("doc_id").over(first))
        .withColumn("group_size", F.count("*").over(group))
    )
    return copies.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    ).unionAll(
        rest.select("doc_id", "keep_id", "group_size", (F.col("place") == 1).alias("kept"), F.col("digest").alias("text_sha256"))
    )


def drop_copies(documents: DataFrame, support: float = 0.001) -> DataFrame:
    """The documents that stay, with all their columns.

    Copies of frequent texts leave before anything is shuffled. A winner whose
    row is repeated in the input is reduced to one row at the end."""
    rows = _digests(documents)
    frequent = _frequent(rows, support)
    again = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").groupBy("digest")
    again = again.agg(_winner().alias("keep"), F.count("*").alias("group_size")).where("group_size > 1")
    whole = documents.select(F.struct("*").alias("document"), text_digest(F.col("text")).alias("digest"))
    stays = F.col("keep").isNull() | (
        F.col("document.doc_id").eqNullSafe(F.col("keep.doc_id"))
        & (F.char_length(F.coalesce("document.text", F.lit(""))) == F.col("keep.n_chars"))
    )
    again = stage(again, "repeated-digests")
    for winners in (F.broadcast(frequent), if_few(again, again)):
        whole = whole.join(winners.select("digest", "keep"), "digest", "left").where(stays).drop("keep")
    repeated = rows.groupBy("digest", "doc_id", "n_chars").count().where("count > 1").select("digest").distinct()
    repeated = stage(repeated, "repeated-rows")
    if repeated.isEmpty():
        return whole.select("document.*")
    once = whole.join(repeated, "digest", "left_anti")
    return once.unionAll(whole.join(repeated, "digest", "left_semi").dropDuplicates(["digest"]).select(*once.columns)).select("document.*")
