import datetime as dt

import pytest

from postledger.functions import parsing as P
from postledger.operators import cleaning as C

D = dt.date(2021, 1, 20)


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


EDITED_CASES = [
    (None, False), ("", False), ("nan", False), ("True", True), ("tRuE", True), ("FALSE", False),
    ("1370000060.0", True), ("1370000000.5", True), ("1370000000.0", False), ("1369999940.0", False),
    ("1", False), ("1.37000006e9", True), ("soon", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_edited_rule_and_zone_independence(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e, "1370000000") for e, _ in EDITED_CASES], "edited string, created string")
        out = df.select(
            P.epoch_to_timestamp("created").alias("ts"), "edited"
        ).select(P.edited_flag("edited", "ts").alias("x"))
        assert [r.x for r in out.collect()] == [want for _, want in EDITED_CASES]
        ts = one_col(spark, ["1356998400.5"]).select(P.epoch_to_timestamp("v").alias("t")).first().t
        assert ts == dt.datetime(2013, 1, 1, 0, 0, 0, 500000)
        stamped = one_col(spark, ["1356998399", "1356998400"]).select(P.epoch_to_timestamp("v").alias("t"))
        assert [r.m for r in stamped.select(P.month_key("t").alias("m")).collect()] == ["2012-12", "2013-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_parsing(spark):
    values = ["1356998400.5", "1.388373350e+09", "nan", "NaN", "Infinity", "soon", None, "", "-0.0000005",
              "1356998400.1234567", "1e30", "1356998399"]
    got = [r.t for r in one_col(spark, values).select(P.epoch_to_timestamp("v").alias("t")).collect()]
    assert got == [
        dt.datetime(2013, 1, 1, 0, 0, 0, 500000), dt.datetime(2013, 12, 30, 3, 15, 50), None, None, None, None,
        None, None, dt.datetime(1970, 1, 1), dt.datetime(2013, 1, 1, 0, 0, 0, 123456), None,
        dt.datetime(2012, 12, 31, 23, 59, 59),
    ]


def test_whole_numbers(spark):
    values = ["5", "-7", "+3", "12.00", "5.", "5.5", "12x", "", None, "2147483647", "2147483648", " 8 ", "1e3"]
    got = [r.n for r in one_col(spark, values).select(P.parse_whole_number("v").alias("n")).collect()]
    assert got == [5, -7, 3, 12, 5, None, None, None, None, 2147483647, None, 8, None]


def test_counters_abs_and_narrow(spark):
    df = spark.createDataFrame([("-7", "40000", "200"), ("-32768", "-32768", "-2147483648")], "score string, ups string, num_comments string")
    wide = df.select(C.parse_counter("score").alias("s"), C.parse_counter("ups").alias("u"), C.parse_counter("num_comments").alias("c"))
    assert [tuple(r) for r in wide.collect()] == [(-7, 40000, 200), (-32768, 32768, -2147483648)]
    narrow = df.select(
        C.parse_counter("score", narrow=True).alias("s"),
        C.parse_counter("ups", narrow=True).alias("u"),
        C.parse_counter("num_comments", narrow=True).alias("c"),
    )
    assert [tuple(r) for r in narrow.collect()] == [(-7, 25536, -56), (-32768, 32768, 0)]


def test_missing_tokens_and_fill(spark):
    values = ["", "NA", "null", "nan", "#N/A N/A", "None", "na", " NA", None, "text"]
    got = [r.f for r in one_col(spark, values).select(P.fill_missing_text("v").alias("f")).collect()]
    assert got == ["", "", "", "", "", "None", "na", " NA", "", "text"]


def test_boolean_flags(spark):
    values = ["True", "off", "tr", "maybe", "o", " YES ", "NA", None, "1", "F"]
    df = one_col(spark, values)
    got = [(r.a, r.b, r.c) for r in df.select(
        P.parse_strict_bool("v").alias("a"), P.is_self_flag("v").alias("b"), P.is_self_bad("v").alias("c")
    ).collect()]
    assert got == [
        (True, True, False), (None, False, False), (None, True, False), (None, None, True), (None, None, True),
        (None, True, False), (None, None, False), (None, None, False), (None, True, False), (None, False, False),
    ]
