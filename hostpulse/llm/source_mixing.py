"""Mixing sources to target weights, with a cap on how often a text repeats.

Each source gets a share of the word budget in proportion to its weight. A
source that would have to repeat its texts more than ``max_epochs`` times is
clamped there and its excess goes to the others by weight, until none is above
its cap. The only state of that search is the level, words per unit of weight,
so any number of sources can take part.

A source's texts are then repeated as often as whole epochs fit. The remainder
comes from a seeded draw: texts fall into bins by hash, and the bins up to a
cut-off, whose words come nearest to the remainder, are taken once more.

Defined results: a null text has no words, null is a source of its own, a
source without weight or words gets nothing. Columns of the input that carry
the name of a result column are replaced. Equal rows share their draw."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
RESULTS = ("words", "source_words", "target", "copies")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Words per unit of weight at which the capped shares add up to ``budget``.

    ``sources`` has ``source_words`` and ``weight``. Infinite when even all caps
    together stay below the budget."""
    level, clamped = 0.0, -1
    while True:
        cap = F.col("source_words") * max_epochs
        full = (cap <= F.col("weight") * level) & (F.col("weight") > 0)
        row = sources.agg(
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row.open <= 0:
            return math.inf
        if row.clamped == clamped:
            return level
        level, clamped = (budget - row.given) / row.open, row.clamped


def mix_sources(
    documents: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2, seed: int = 17
) -> DataFrame:
    """``documents`` with the number of ``copies`` that the mix takes of each.

    ``weights`` has one row per source: ``source``, ``weight``. The mix holds
    ``share`` times the words of all documents. Also added: ``words``, and the
    source's ``source_words`` and ``target`` in words."""
    documents = documents.drop(*RESULTS)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BINS))
    bins = documents.groupBy("source", draw.alias("bin")).agg(F.sum(count_words(F.col("text"))).alias("bin_words"))
    bins = stage(bins, "mix-bins")
    weights = weights.select(F.col("source").alias("of"), F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    sources = bins.groupBy("source").agg(F.sum("bin_words").alias("source_words"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").na.fill(0.0, ["weight"])
    sources = stage(sources, "mix-sources")

    total = sources.agg(F.sum("source_words")).first()[0] or 0
    level = fill_level(sources, share * total, max_epochs)
    cap = F.col("source_words") * float(max_epochs)
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(level))).otherwise(0.0)
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_words"))), F.lit(0))
    plan = sources.select(F.col("source").alias("of"), "source_words", target.alias("target"), epochs.alias("epochs"))

    upto = F.sum("bin_words").over(Window.partitionBy("source").orderBy("bin"))
    cuts = (
        bins.withColumn("middle", upto - F.col("bin_words") / 2)
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("middle") < F.col("target") - F.col("epochs") * F.col("source_words"))
        .groupBy("of").agg(F.max("bin").alias("last_bin"))
        .withColumnRenamed("of", "cut_of")
    )
    plan = plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    plan = stage(plan.withColumnsRenamed({c: f"_mix_{c}" for c in plan.columns}), "mix-plan")
    mixed = documents.join(plan, F.col("source").eqNullSafe(F.col("_mix_of")), "left")
    more = F.when(draw <= F.col("_mix_last_bin"), 1).otherwise(0)
    return mixed.select(
        *documents.columns,
        count_words(F.col("text")).alias("words"),
        F.col("_mix_source_words").alias("source_words"),
        F.col("_mix_target").alias("target"),
        (F.col("_mix_epochs") + more).cast("int").alias("copies"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it."""
    taken = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.drop(*RESULTS)
