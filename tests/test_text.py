from hostpulse.operators.text import word_count


def test_word_count_splits_only_on_ascii_whitespace(spark):
    # Texts with tabs, form feeds, a no-break space and repeats, made up for the test.
    docs = [("a b\tb\n\nc\r\fA",), ("x\u00a0y  a",), (None,), ("",), ("a b\tb\n\nc\r\fA",)]
    df = spark.createDataFrame(docs, "text string")
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == {"a": 3, "b": 4, "c": 2, "A": 2, "x\u00a0y": 1}
