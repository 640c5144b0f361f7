"""Reports that stay within bounds on large tables: whole-row comparisons and counts of finished files. All rows are made up for the test."""

from collections import Counter

import pytest

from panelkit.operators.quality import exact_duplicates, snapshot_diff
from panelkit.plans import analytics
from panelkit.sinks import single_file

ROWS = [(None, "a", 0.0), ("a", None, -0.0), ("a", None, 0.0), (None, "a", 0.0), (None, "a", 1.0), (None, None, float("nan")),
        (None, None, float("nan")), ("b", "c", 2.0)] + [("x", "y", 3.0)] * 50
SCHEMA = "p string, q string, v double"


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_exact_duplicates_group_only_rows_that_can_repeat(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    found = exact_duplicates(df)
    assert tuple(found.first()) == (4, 1 + 1 + 1 + 49)
    assert "LeftSemi" in plan_of(found)
    assert tuple(exact_duplicates(df.limit(0)).first()) == (0, 0)


def test_snapshot_diff_computes_each_version_once(spark):
    old, new = spark.createDataFrame(ROWS[:6] + ROWS[-3:], SCHEMA), spark.createDataFrame(ROWS[2:], SCHEMA)
    got = snapshot_diff(new, old)
    key = lambda r: (r[0], r[1], str(abs(r[2])))
    a, b = Counter(map(key, ROWS[2:])), Counter(map(key, ROWS[:6] + ROWS[-3:]))
    want = Counter({("added", *k): n for k, n in (a - b).items()}) + Counter({("removed", *k): n for k, n in (b - a).items()})
    assert Counter((r["change"], *key(r[1:])) for r in got.collect()) == want
    assert plan_of(got).count("LogicalRDD") + plan_of(got).count("LocalRelation") == 2
    assert snapshot_diff(new, new).count() == 0


@pytest.mark.parametrize("part", [1, 7, 64, 1 << 20])
def test_csv_records_with_line_breaks_in_fields(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr(single_file, "PART", part)
    monkeypatch.setattr(single_file, "BLOCK", 5)
    path = str(tmp_path / "rows.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(',name\n0,"two\nlines ""quoted\n"""\n1,plain\n2,"\n\n"\n')
    assert single_file.csv_records(spark, path) == 4


def test_first_dose_days_are_found_before_doses_are_summed(spark, tmp_path):
    rows = [("7", "2021-03-02", None, 2.0), ("7.0", "02-03-2021", None, -0.5), ("7", "2021-03-01", None, 0.0), ("7", "2021-03-05", None, 9.0), ("8", "2021-03-01", "b", 1.0)]
    spark.createDataFrame([("r", 1, "c", 1.0, 1, None, *row) for row in rows],
                          "region string, codigo_region int, comuna string, poblacion double, centro_id long, loaded_at timestamp, "
                          "codigo_comuna string, fecha string, dosis string, cantidad double").write.parquet(f"{tmp_path}/vaccinations.parquet")
    found = analytics.first_dose_dates(spark, str(tmp_path))
    assert sorted((r[0], r[1], str(r[2]), float(r[3])) for r in found.collect()) == [(7, None, "2021-03-02", 1.5), (8, "b", "2021-03-01", 1.0)]
    assert "InMemoryRelation" in plan_of(found)
