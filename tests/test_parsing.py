"""Parsing of codes and dates, and reading feeds from CSV, on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.parsing import date_spelling, parse_code, parse_date, parse_date_strict
from panelkit.sources.feeds import load_fact_feed, read_feed_csv, type_fact_feed
from panelkit.sources.tables import read_table

CODES = [
    ("11001", 11001), (" 11001 ", 11001), ("11001.0", 11001), ("11001.00", 11001),
    ("11001.5", None), ("-1", None), ("", None), ("abc", None), ("1e3", None), (None, None),
]

DATES = [
    ("2021-03-01", dt.date(2021, 3, 1), "iso"),
    ("01-03-2021", dt.date(2021, 3, 1), "day_first"),
    ("2021-03-01 17:45:00", dt.date(2021, 3, 1), "iso_time"),
    ("2021-02-30", None, "bad"),
    ("31-04-2021", None, "bad"),
    ("2021/03/01", None, "bad"),
    ("2021-3-1", None, "bad"),
    ("", None, "bad"),
    ("n/a", None, "bad"),
    (None, None, "null"),
]


def test_parse_code(spark):
    df = spark.createDataFrame([(t,) for t, _ in CODES], "t string")
    got = [r[0] for r in df.select(parse_code("t")).collect()]
    assert got == [v for _, v in CODES]


def test_parse_date_and_spelling(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "t string")
    rows = df.select(parse_date("t"), date_spelling("t")).collect()
    assert [r[0] for r in rows] == [d for _, d, _ in DATES]
    assert [r[1] for r in rows] == [s for _, _, s in DATES]


def test_strict_date_parse_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2021-03-01",), (None,), ("02-03-2021",)], "t string")
    assert [r[0] for r in good.select(parse_date_strict("t")).collect()] == [
        dt.date(2021, 3, 1), None, dt.date(2021, 3, 2)]
    bad = spark.createDataFrame([("2021-03-01",), ("not a date",)], "t string")
    with pytest.raises(Exception, match="unparseable date"):
        bad.select(parse_date_strict("t")).collect()


def test_csv_feed_types_like_parquet(spark, sf_tiny, tmp_path):
    """A feed written to CSV and read back as text loads to the same rows as the Parquet table."""
    raw = read_table(spark, sf_tiny, "confirmed_cases")
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    path = str(tmp_path / "confirmed_csv")
    (as_text.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    from_csv = read_feed_csv(spark, path, tuple(raw.columns))
    a = type_fact_feed(from_csv, spec.CONFIRMED).drop(spec.LOADED_AT)
    b = type_fact_feed(raw, spec.CONFIRMED).drop(spec.LOADED_AT)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("feed", spec.FACT_FEEDS, ids=[f.table for f in spec.FACT_FEEDS])
def test_loading_keeps_every_row(spark, odd_dir, feed):
    """Kept plus quarantined rows equal the input, on the table set with odd rows."""
    raw = read_table(spark, odd_dir, feed.table)
    loaded = load_fact_feed(raw, feed)
    assert loaded.kept.count() + loaded.quarantine.count() == raw.count()
    reasons = {r[0] for r in loaded.quarantine.select("reason").distinct().collect()}
    allowed = {spec.REASON_UNKNOWN_CODE, spec.REASON_BAD_DATE}
    if feed.kind == "flow":
        allowed.add(spec.REASON_INVALID_QUANTITY)
    assert reasons <= allowed
