"""What loading, exporting and merging write, held against hand-written rows made up for the test."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.quality import column_profile, contract_violations
from panelkit.plans import core, publishing
from panelkit.plans.panel import build_panel
from panelkit.sinks import exports
from panelkit.sinks.tables import merge_latest_revisions
from panelkit.sinks.versions import VersionStore
from panelkit.sources.publisher import publisher_sources
from tests.test_publisher import FILES, write_files


def text_of(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def published_rows(spark, n):
    """`n` made-up rows of the published table."""
    kinds = dict(spec.PANEL_SCHEMA)
    values = {"region": "concat('Valle d''Oro ', id)", "comuna": "'Ñandú'", "fecha": "DATE '2021-03-01'"}
    return spark.range(n).select("id", *[F.expr(values.get(c, "1")).cast(kinds[c]).alias(c) for c in spec.PANEL_COLUMNS])


@pytest.mark.parametrize("rows,batches", [(0, []), (1, [1]), (1001, [1001]), (1002, [1001, 1]), (2003, [1001, 1001, 1])])
def test_sql_script_batches(spark, rows, batches):
    statements = exports.sql_script(published_rows(spark, rows)).orderBy("seq").collect()
    assert [s["seq"] for s in statements] == list(range(2 + len(batches)))
    assert [s["rows_in_statement"] for s in statements] == [0, 0, *batches]
    assert statements[0]["statement"] == "DROP TABLE IF EXISTS casos;"
    for s, first in zip(statements[2:], range(0, rows, 1001)):
        assert s["statement"].startswith("INSERT INTO casos (`id`, `region`, ")
        assert f"VALUES ({first},'Valle d''Oro {first}',1,1.00,1.0,'2021-03-01',1,'Ñandú',1.0," in s["statement"]
        assert s["statement"].count("'Ñandú'") == s["rows_in_statement"] and s["statement"].endswith(");")


def test_gap_layout_writes_zero_dates(spark, tmp_path):
    panel = build_panel(publisher_sources(spark, write_files(tmp_path, FILES)), stamp_gaps=False)
    publishing.write_gap_exports(panel, str(tmp_path / "out"))
    lines = text_of(tmp_path / "out" / "csv").splitlines()
    assert lines[0].startswith(",region,codigo_region,")
    assert lines[5] == "4,Norte,1,20.25,2000.0,0,1102,Ñandú,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0"
    assert lines[6].startswith("5,Valle d'Oro,6,30.00,3000.0,2021-03-05,6101,O'Brien,2.0,1.0,")
    objects = json.loads(text_of(tmp_path / "out" / "json"))
    assert [o["fecha"] for o in objects[3:6]] == ["2021-03-05", 0, "2021-03-05"]
    assert list(objects[4]) == list(spec.PANEL_COLUMNS)
    assert "(4,'Norte',1,20.25,2000.0,'0',1102," in text_of(tmp_path / "out" / "sql")


def test_loading_keeps_rejected_rows(spark, odd_dir, tmp_path):
    kept = core.vaccination_feed_load(spark, odd_dir, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert kept.count() + rejected.count() == spark.read.parquet(f"{odd_dir}/vaccinations.parquet").count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons and reasons <= {"unknown_code", "bad_date", "invalid_quantity"}


def test_dimension_report(spark, tmp_path):
    rows = [(1, "A", "R", 1, 5.0, 1.0), (1, "B", "R", 1, 5.0, 1.0), (2, None, "R", 1, 5.0, None), (3, "C", "R", 1, 5.0, None)]
    spark.createDataFrame(rows, "codigo_comuna bigint, comuna string, region string, codigo_region int, poblacion double, superficie_km2 double") \
        .write.parquet(str(tmp_path / "communes.parquet"))
    assert core.commune_dimension_load(spark, str(tmp_path), str(tmp_path / "report")).count() == 4
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert sorted(tuple(r) for r in report) == [(1, "duplicate_code", 2), (2, "null_required", 1)]


def test_repeated_merge_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2021-03-01", 5, "2021-03-02"), (1, "2021-03-01", 7, "2021-03-04"), (1, "2021-03-01", 6, "2021-03-04"),
                                  (2, "2021-03-01", None, "2021-03-02")], "k int, d string, v int, loaded_at string")
    store = VersionStore(spark, str(tmp_path / "table"))
    late, early = rows.where("loaded_at > '2021-03-03'"), rows.where("loaded_at < '2021-03-03'")
    for batch in (late, early, late, rows):
        table = merge_latest_revisions(store, batch, ["k", "d"], "v")
    assert sorted(map(tuple, table.select("k", "d", "v", "loaded_at", "n_releases").collect())) == [
        (1, "2021-03-01", 7, "2021-03-04", 2), (2, "2021-03-01", None, "2021-03-02", 1)]


def test_contract_violations_and_profile(spark):
    good = published_rows(spark, 3)
    assert contract_violations(good, spec.PUBLISHED_CONTRACT).count() == 0
    bad = good.withColumn("comuna", F.when(F.col("id") == 1, "a name of over twenty letters").otherwise(F.col("comuna"))) \
        .withColumn("region", F.when(F.col("id") > 0, F.col("region"))) \
        .withColumn("casos_diarios", F.when(F.col("id") == 2, F.lit(100000)).otherwise(1).cast("decimal(18,1)")) \
        .withColumn("id", F.when(F.col("id") == 2, 1).otherwise(F.col("id")))
    found = {(r["column_name"], r["rule"]): r["violations"] for r in contract_violations(bad, spec.PUBLISHED_CONTRACT).collect()}
    assert found == {("comuna", "max_length"): 1, ("region", "not_null"): 1, ("casos_diarios", "numeric"): 1, ("id", "unique"): 2}
    profile = {r["column_name"]: (r["data_type"], r["non_null"], r["rows"]) for r in column_profile(bad).collect()}
    assert profile["region"] == ("string", 2, 3) and profile["fecha"] == ("date", 3, 3)


def test_second_refresh_publishes_nothing(spark, sf_tiny, tmp_path):
    first = publishing.refresh(spark, sf_tiny, str(tmp_path / "target"))
    again = publishing.refresh(spark, sf_tiny, str(tmp_path / "target"))
    assert first.publish.published and first.publish.rows_added == first.published.count()
    assert not again.publish.published and again.publish.version_path is None
    assert VersionStore(spark, str(tmp_path / "target")).commits().count() == 1
