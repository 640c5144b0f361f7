"""The panel kept up to date month by month, and the compacted change log. All rows are made up for the test."""

import contextlib
import datetime as dt
import glob
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelkit.plans import core, incremental
from panelkit.plans.panel import build_panel
from panelkit.streaming import state as panel_state
from panelkit.streaming.changelog import KeyedChangeLog
from panelkit.streaming.state import PanelState, changed_reports, sources_from_state
from panelkit.streaming.state import CASES_SCHEMA, DOSES_SCHEMA
from panelkit.streaming.totals import MonthlyTotals
from tests.compare import normalised
from tests.test_publisher import rows_of

OBSERVATIONS = "feed string, codigo_comuna bigint, fecha date, measure string, value decimal(18,1), centro_id bigint, loaded_at timestamp"


def observations(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(feed, k, dt.date.fromisoformat(d), m, None if v is None else Decimal(v), None, dt.datetime.fromisoformat(t))
                                  for feed, k, d, m, v, t in rows], OBSERVATIONS)


BATCHES = [
    [("confirmed_cases", 1, d, "casos_confirmados", v, "2021-06-01") for d, v in
     (("2021-01-04", 5), ("2021-01-29", 9), ("2021-02-05", 12), ("2021-04-02", 20), ("2021-04-30", 26), ("2021-05-07", 30))]
    + [("vaccinations", 2, d, "primera_dosis", 1, "2021-06-01") for d in ("2021-01-05", "2021-01-30", "2021-03-15", "2021-05-01")],
    # a revision at the end of January changes January and the first report of February
    [("confirmed_cases", 1, "2021-01-29", "casos_confirmados", 10, "2021-06-02")],
    # a dose of March belongs to the first report of April
    [("vaccinations", 2, "2021-03-16", "primera_dosis", 4, "2021-06-03"), ("active_cases", 2, "2021-05-07", "casos_activos", 3, "2021-06-03")],
    # a new report date in March takes over part of April's period; a late one comes before all others
    [("confirmed_cases", 2, "2021-03-15", "casos_confirmados", 7, "2021-06-04")],
    [("confirmed_cases", 2, "2020-12-28", "casos_confirmados", 2, "2021-06-05"), ("fatal_cases", 1, "2021-07-01", "casos_fallecidos", 2, "2021-06-05")],
]


def dimension(spark):
    return spark.createDataFrame([(1, "A", "R", 1, 100, 2), (2, "B", "R", 1, 200, 3)],
                                 "codigo_comuna bigint, comuna string, region string, codigo_region int, poblacion int, superficie_km2 int") \
        .selectExpr("codigo_comuna", "comuna", "region", "codigo_region", "CAST(poblacion AS DECIMAL(18,1)) poblacion",
                    "CAST(superficie_km2 AS DECIMAL(18,2)) superficie_km2")


def months_written(root):
    latest = max(glob.glob(f"{root}/v*"))
    return {t: sorted(os.path.basename(p)[6:] for p in glob.glob(f"{latest}/{t}/month=*")) for t in ("cases", "doses", "result")}


def test_batches_rewrite_only_their_months(spark, tmp_path):
    dim, root = dimension(spark), str(tmp_path / "state")
    compute = lambda src, cal: build_panel(src, cal=cal)
    written, seen = [], []
    for n, batch in enumerate(BATCHES):
        state = PanelState(spark, root, dim, compute)  # as after a restart
        assert state.apply(observations(spark, batch), n)
        assert not state.apply(observations(spark, batch), n)
        written.append(months_written(root))
        seen += batch
        every = observations(spark, seen)
        cases = every.where("feed <> 'vaccinations'").selectExpr("feed", "codigo_comuna", "fecha", "value", "loaded_at")
        doses = every.where("feed = 'vaccinations'").selectExpr("codigo_comuna", "fecha", "measure AS dosis", "value")
        assert rows_of(state.result()) == rows_of(build_panel(sources_from_state(dim, cases, doses)))
    assert written[1] == {"cases": ["2021-01"], "doses": [], "result": ["2021-01", "2021-02"]}
    assert written[2] == {"cases": ["2021-05"], "doses": ["2021-03"], "result": ["2021-04", "2021-05"]}
    assert written[3]["result"] == ["2021-03", "2021-04"]
    assert written[4]["result"] == ["2020-12", "2021-01"]


def test_batches_add_parts_and_merge_them_at_the_limit(spark, tmp_path, monkeypatch):
    """A batch leaves the stored rows of its months unread; a month with many parts becomes one, without old versions."""
    monkeypatch.setattr(panel_state, "MOST_PARTS", 2)
    state = PanelState(spark, str(tmp_path), dimension(spark), lambda src, cal: build_panel(src, cal=cal))
    parts, stored = [], []
    for n in range(3):
        state.apply(observations(spark, [("confirmed_cases", 1, "2021-01-04", "casos_confirmados", 5 + n, f"2021-06-0{n + 1}"),
                                         ("vaccinations", 1, "2021-01-04", "primera_dosis", 1, "2021-06-01")]), n)
        manifest = state._manifest()
        parts.append([len(manifest[t]["2021-01"]) for t in ("cases", "doses")])
        stored.append([spark.read.parquet(*manifest[t]["2021-01"]).count() for t in ("cases", "doses")])
        assert [r["casos_confirmados"] for r in state.updates().collect()].count(5 + n) == 1
    assert parts == [[1, 1], [2, 2], [1, 1]] and stored == [[1, 1], [2, 2], [1, 1]]
    assert spark.read.parquet(*manifest["doses"]["2021-01"]).first()["value"] == 3


def test_a_batch_is_read_once_for_its_months(spark, tmp_path):
    """Days and months of a batch come from writing it: each feed's rows are read once, also repeated and odd ones."""
    rows = [*BATCHES[0], *BATCHES[0][-2:], ("active_cases", 9, "2021-01-04", "casos_activos", None, "2021-06-01")]
    observations(spark, rows).write.parquet(f"{tmp_path}/batch")
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    batch = spark.read.parquet(f"{tmp_path}/batch").mapInArrow(counted, OBSERVATIONS)
    state = PanelState(spark, f"{tmp_path}/state", dimension(spark), lambda src, cal: build_panel(src, cal=cal))
    assert state.apply(batch, 0, stored=True)
    assert reads.value == 2 * len(rows)  # once for the cases and once for the doses
    assert state._manifest()["reports"] == ["2021-01-04", "2021-01-29", "2021-02-05", "2021-04-02", "2021-04-30", "2021-05-07"]
    assert state.apply(observations(spark, []), 1) and state.result().count() == 12 and state.updates().count() == 0


def test_run_stopped_before_its_commit(spark, tmp_path):
    state = PanelState(spark, str(tmp_path), dimension(spark), lambda src, cal: build_panel(src, cal=cal))
    state.apply(observations(spark, BATCHES[0]), 0)
    before = rows_of(state.result())

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    state.store.commit = stopped
    with pytest.raises(RuntimeError):
        state.apply(observations(spark, BATCHES[1]), 1)
    again = PanelState(spark, str(tmp_path), dimension(spark), lambda src, cal: build_panel(src, cal=cal))
    assert rows_of(again.result()) == before
    assert again.apply(observations(spark, BATCHES[1]), 1)
    assert rows_of(again.result()) != before


def test_changed_reports():
    reports = [dt.date(2021, 1, d) for d in (4, 11, 18)]
    changed = lambda *days: sorted(r.day for r in changed_reports(reports, {dt.date(2021, 1, d) for d in days}))
    assert changed(4) == [4, 11] and changed(5) == [11] and changed(18) == [18] and changed(19) == [] and changed(1, 12) == [4, 18]


def test_refresh_by_release_equals_the_panel(spark, odd_dir):
    got, want = incremental.incremental_panel_refresh(spark, odd_dir), core.commune_panel(spark, odd_dir)
    assert normalised(map(tuple, got.collect())) == normalised(map(tuple, want.collect()))


def test_runs_due_together_read_the_feeds_once(spark, tmp_path, odd_dir, monkeypatch):
    """Each run gets the rows that it would read alone, also after a stop; repeated rows stay, rows without a release time do not count."""
    for table in ("communes", "confirmed_cases", "active_cases", "fatal_cases", "vaccinations"):
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        if table != "communes":
            unreleased = rows.limit(5).withColumn("loaded_at", F.lit(None).cast(rows.schema["loaded_at"].dataType))
            rows = rows.unionByName(rows.limit(5)).unionByName(unreleased)
        rows.write.parquet(f"{tmp_path}/in/{table}.parquet")
    base = f"{tmp_path}/in"
    times = incremental.release_schedule(spark, base, every_days=300)
    times.insert(1, str(spark.read.parquet(f"{base}/confirmed_cases.parquet").agg({"loaded_at": "max"}).first()[0])[:10])
    times.append("2100-01-01")  # nothing is released after the last feed row
    times = sorted(times)

    def applied(job, run, stop_after=None):
        seen, stops = [], {stop_after}

        def apply(obs, n, info, stored=False):
            if len(seen) in stops:
                stops.clear()
                raise RuntimeError("stopped")
            seen.append((n, info, sorted(map(str, obs.collect()))))
            return True

        job.state = SimpleNamespace(apply=apply, last_batch=lambda: seen[-1][0] if seen else None, last_info=lambda: seen[-1][1] if seen else None)
        with contextlib.suppress(RuntimeError):
            run(job)
        run(job)
        return seen

    alone = applied(incremental.IncrementalPanel(spark, base, str(tmp_path)), lambda job: [job.run(t) for t in times])
    reads, sources = [], incremental.panel_sources
    monkeypatch.setattr(incremental, "panel_sources", lambda *a, **bounds: reads.append(bounds) or sources(*a, **bounds))
    job = incremental.IncrementalPanel(spark, base, str(tmp_path))
    reads.clear()
    assert applied(job, lambda job: job.catch_up(times), stop_after=2) == alone and len(alone) == len(times)
    assert reads == [{"after": None, "until": times[-1]}, {"after": times[1], "until": times[-1]}]


def test_a_run_keeps_no_batch_in_memory(spark, tmp_path, odd_dir):
    job = incremental.IncrementalPanel(spark, odd_dir, str(tmp_path))
    job.state = SimpleNamespace(last_batch=lambda: None, last_info=lambda: None, apply=lambda obs, n, info: not obs.is_cached)
    assert job.run("2030-01-01")


def test_change_log_reads_snapshot_and_later_changes(spark, tmp_path):
    log = KeyedChangeLog(spark, str(tmp_path), ["k"], compact_every=3)
    assert log.current() is None
    for n in range(5):
        log.append(spark.createDataFrame([(n % 2, n), (10 + n, n)], "k int, v int"), n)
    log.append(spark.createDataFrame([(1, 3), (13, 3)], "k int, v int"), 3)  # run again after a failure
    assert log.snapshots.commits().count() == 1 and log.changes(2).select("_batch_id").distinct().count() == 2
    assert sorted(map(tuple, log.current().collect())) == [(0, 4), (1, 3), (10, 0), (11, 1), (12, 2), (13, 3), (14, 4)]


def test_totals_add_each_batch_once_and_write_only_its_months(spark, tmp_path):
    schema = "k int, day date, n bigint"
    batches = [[], [(1, "2021-01-04", 2), (1, "2021-01-04", 3), (None, "2021-02-01", 1)], [(1, "2021-01-04", 4), (2, "2021-01-31", 1)], [(2, "2021-03-01", 7)]]
    for n, rows in enumerate(batches):
        totals = MonthlyTotals(spark, str(tmp_path), ["k", "day"], "day", {"n": "bigint"})  # as after a restart
        for _ in range(2):
            totals.add(spark.createDataFrame([(k, dt.date.fromisoformat(d), v) for k, d, v in rows], schema), n)
        if n == 0:
            assert totals.current().count() == 0
    assert sorted(map(str, (tuple(r) for r in totals.current().collect()))) == sorted(map(str, [
        (1, dt.date(2021, 1, 4), 9), (None, dt.date(2021, 2, 1), 1), (2, dt.date(2021, 1, 31), 1), (2, dt.date(2021, 3, 1), 7)]))
    assert [os.path.basename(p) for p in glob.glob(f"{max(glob.glob(f'{tmp_path}/v*'))}/data/month=*")] == ["month=2021-03"]
