"""Comparing stored versions by digests, and releasing the panel as single files."""

import csv
import hashlib
import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from panelkit.plans import publishing, publishing_sql
from panelkit.session import work_dir
from panelkit.sinks import exports
from panelkit.sinks.digests import changed_rows, differing_ranges, write_with_digests
from panelkit.sinks.single_file import join_parts, mounted
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_stored_version_changes_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(publishing.stored_version_changes(spark, base), publishing_sql.SNAPSHOT_DIFF_SQL, base)


def test_only_differing_ranges_are_read(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, "a", "b"]), rng.choice([None, 1, 2])) for _ in range(500)]
    changed = rows[1:] + [(3, None, 1), (3, None, 1)]
    tables = [spark.createDataFrame(r, "k int, a string, b int") for r in (rows, changed, rows[::-1], [(k, b and str(b), None) for k, _, b in rows])]
    paths = [f"{work_dir(spark, 'digest-test')}" for _ in tables]
    for table, path in zip(tables, paths):
        write_with_digests(table, path, [F.col("k") % 3, F.col("k")])
    assert differing_ranges(spark, paths[0], paths[2]) == []
    assert changed_rows(paths[0], paths[2], tables[0]).collect() == []
    first = "none.none" if rows[0][0] is None else f"{rows[0][0] % 3}.{rows[0][0]}"
    assert differing_ranges(spark, paths[0], paths[1]) == sorted({first, "0.3"})
    scans = re.findall(r"PartitionFilters: \[(.*?)\]", changed_rows(paths[0], paths[1], tables[0])._jdf.queryExecution().executedPlan().toString())
    assert scans and all("key_range" in s and first in s and "0.3" in s for s in scans)
    for k in (1, 3):
        got = changed_rows(paths[0], paths[k], tables[0]).collect()
        whole = tables[k].exceptAll(tables[0]).collect()
        assert sorted(map(str, (tuple(r)[1:] for r in got if r["change"] == "added"))) == sorted(map(str, map(tuple, whole)))


def files_of(spark, published):
    folder = mounted(work_dir(spark, "release-test"))
    rows = {r["file"]: r for r in publishing.write_release_files(published, folder).collect()}
    assert sorted(os.listdir(folder)) == ["panel.csv", "panel.json", "panel.sql"] == sorted(rows)
    texts = {}
    for name, row in rows.items():
        with open(f"{folder}/{name}", "rb") as file:
            content = file.read()
        assert (row["bytes"], row["sha256"]) == (len(content), hashlib.sha256(content).hexdigest())
        texts[name] = content.decode()
    return rows, texts


def test_release_files_are_complete(spark, odd_dir):
    published = publishing.panel_refresh(spark, odd_dir)
    quoted = published.withColumn("comuna", F.when(F.col("id") % 50 == 0, "O'Higgins (norte), \"x\"").otherwise(F.col("comuna")))
    rows, texts = files_of(spark, quoted)
    n = quoted.count()
    assert {r["n_rows"] for r in rows.values()} == {n}
    table = list(csv.reader(texts["panel.csv"].splitlines()))
    assert table[0] == ["", *quoted.columns[1:]] and [int(r[0]) for r in table[1:]] == list(range(n))
    assert [r["comuna"] for r in json.loads(texts["panel.json"])] == [r[7] for r in table[1:]]
    assert texts["panel.sql"].splitlines() == [r["statement"] for r in exports.sql_script(quoted).orderBy("seq").collect()]
    again, _ = files_of(spark, quoted.repartition(5, "comuna"))
    assert {k: r["sha256"] for k, r in again.items()} == {k: r["sha256"] for k, r in rows.items()}


def test_empty_panel_and_unmounted_folder(spark, odd_dir):
    rows, texts = files_of(spark, publishing.panel_refresh(spark, odd_dir).limit(0))
    assert {r["n_rows"] for r in rows.values()} == {0}
    assert json.loads(texts["panel.json"]) == [] and len(texts["panel.csv"].splitlines()) == 1 and len(texts["panel.sql"].splitlines()) == 2
    with pytest.raises(ValueError):
        join_parts(spark, "unused", "hdfs://store/panel.csv")


def test_script_literals_with_apostrophes_as_spaces(spark):
    df = spark.createDataFrame([("O'Higgins",), (None,)], "name string")
    literal = lambda mode: [r[0] for r in df.select(exports.sql_literal(F.col("name"), df.schema["name"].dataType, mode)).collect()]
    assert literal("space") == ["'O Higgins'", "NULL"]
    assert literal("double") == ["'O''Higgins'", "NULL"]
