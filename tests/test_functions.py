import pytest

from hostpulse.functions import (
    double_or_null,
    int_or_null,
    long_or_null,
    minute_start,
    parse_bound,
    parse_dmy_hm,
    resolve_range,
)


def test_minute_start_floors_towards_negative_infinity(spark):
    df = spark.createDataFrame([(-61,), (-1,), (0,), (59,), (60,), (1704067259,)], "ts bigint")
    got = [r[0] for r in df.select(minute_start("ts")).collect()]
    assert got == [-120, -60, 0, 0, 60, 1704067200]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/01/2024 00:00", 1704067200),
        ("1/1/2024 0:1", 1704067260),
        ("  28/02/2026 00:00 ", 1772236800),
        ("29/02/2024 23:59", 1709251140),
    ],
)
def test_parse_bound(text, expected):
    assert parse_bound(text) == expected


@pytest.mark.parametrize(
    "text",
    ["31/02/2024 00:00", "01-01-2024 00:00", "01/01/2024", "", "1/1/24 00:00", "01/01/2024 24:00", "01/13/2024 00:00"],
)
def test_parse_bound_rejects(text):
    with pytest.raises(ValueError):
        parse_bound(text)


def test_resolve_range_order():
    assert resolve_range("01/01/2024 00:00", "01/01/2024 00:00") == (1704067200, 1704067200)
    assert resolve_range(5, 7) == (5, 7)
    with pytest.raises(ValueError):
        resolve_range("01/01/2024 00:01", "01/01/2024 00:00")


def test_parse_dmy_hm_column_matches_driver_parser(spark):
    texts = [
        "01/01/2024 00:00",
        "1/1/2024 0:1",
        " 2/3/2026 5:07 ",
        "31/02/2026 00:00",
        "02-03-2026 00:00",
        "02/03/2026",
        "",
        "1/1/2024  10:30",
        "29/02/2023 00:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_dmy_hm("t")).collect()]
    want = []
    for t in texts:
        try:
            want.append(parse_bound(t))
        except ValueError:
            want.append(None)
    assert got == want


def test_strict_numbers(spark):
    rows = [("12",), ("+7",), ("-3",), (" 4",), ("1e3",), ("0.5",), ("2147483648",), ("",), (None,), ("Infinity",), ("1d",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(int_or_null("t"), long_or_null("t"), double_or_null("t")).collect()
    ints = [r[0] for r in got]
    longs = [r[1] for r in got]
    doubles = [r[2] for r in got]
    assert ints == [12, 7, -3, None, None, None, None, None, None, None, None]
    assert longs[6] == 2147483648
    assert doubles == [12.0, 7.0, -3.0, None, 1000.0, 0.5, 2147483648.0, None, None, None, None]
