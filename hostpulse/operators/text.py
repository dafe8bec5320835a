"""Word count over text columns, the cluster's smoke-test job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five separator characters: space, tab, newline, carriage return, form feed.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every token, splitting at runs of space, tab, newline,
    carriage return and form feed only. Tokens compare exactly (case, accents,
    other Unicode spaces all matter); empty tokens and NULL texts give none.
    Counting aggregates partially per task, so a very frequent word costs one
    partial row per task in the shuffle."""
    tokens = docs.select(F.explode(F.split(F.col(text_col), WHITESPACE_RUN, -1)).alias("word"))
    return tokens.where(F.length("word") > 0).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
