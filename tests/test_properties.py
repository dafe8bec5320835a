"""Algebraic properties of the views, over generated samples."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from hostpulse.operators import rollups, serving
from hostpulse.schemas import SAMPLE_SCHEMA, VIEW_COLUMNS

SCHEMA = T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("part", T.IntegerType())])

# Metrics are multiples of 1/1024 so that sums are exact in any order.
sample = st.tuples(
    st.integers(0, 4),
    st.integers(-130, 400),
    st.integers(-1024, 1024).map(lambda v: max(v, -1024) / 1024),
    st.integers(0, 4096).map(lambda v: v / 64),
    st.integers(0, 4096).map(lambda v: v / 64),
    st.integers(0, 4096).map(lambda v: v / 8),
    st.integers(0, 4096).map(lambda v: v / 8),
    st.integers(0, 3),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*VIEW_COLUMNS).collect())


@SETTINGS
@given(st.lists(sample, min_size=1, max_size=60))
def test_merge_of_any_split_equals_rollup_of_all(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    parts = [df.where(f"part = {p}").drop("part") for p in range(4)]
    whole = df.drop("part")
    assert rows_of(rollups.merge_views(*[rollups.second_rollup(p) for p in parts])) == rows_of(rollups.second_rollup(whole))
    assert rows_of(rollups.merge_views(*[rollups.minute_rollup(p) for p in parts], floor_peaks=True)) == rows_of(
        rollups.minute_rollup(whole)
    )


@SETTINGS
@given(st.lists(sample, min_size=1, max_size=60), st.integers(0, 3))
def test_report_from_views_equals_report_from_samples(spark, rows, cut):
    df = spark.createDataFrame(rows, SCHEMA)
    batch = rollups.minute_rollup(df.where(f"part <= {cut}").drop("part"))
    speed = rollups.second_rollup(df.where(f"part > {cut}").drop("part"))
    served = rollups.serving_view(batch, speed)
    direct = rollups.minute_rollup(df.drop("part"))
    got = [tuple(r) for r in serving.service_report(served, -300, 500, services=None).collect()]
    want = [tuple(r) for r in serving.service_report(direct, -300, 500, services=None).collect()]
    assert got == want


bound_text = st.one_of(
    st.builds(
        lambda d, m, y, h, mi, sep, pad: (
            f"{pad}{d:0{len(str(d))}d}/{m}/{y:04d}{sep}{h}:{mi:02d}{pad}"
        ),
        st.integers(0, 32),
        st.integers(0, 13),
        st.integers(1, 9999),
        st.integers(0, 25),
        st.integers(0, 61),
        st.sampled_from([" ", "  ", "\t", "-", ""]),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.text(alphabet="0123456789/: -", max_size=18),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bound_text, min_size=1, max_size=40))
def test_column_and_driver_bound_parsers_agree(spark, texts):
    from hostpulse.functions import parse_bound, parse_dmy_hm

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_dmy_hm("t")).collect()]
    want = []
    for t in texts:
        try:
            want.append(parse_bound(t))
        except ValueError:
            want.append(None)
    assert got == want
