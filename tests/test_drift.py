"""Feed profiles from merged summaries against exact figures."""

import os
import re
from bisect import bisect_left, bisect_right

import duckdb
import pytest

from panelkit import spec
from panelkit.plans import drift
from panelkit.session import work_dir
from panelkit.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_profile_is_within_its_errors(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r["feed"], r["column_name"], r["month"]): r for r in drift.feed_drift_profile(spark, base).collect()}
    expected = 0
    for feed in spec.FACT_FEEDS:
        table = f"read_parquet('{os.path.join(base, feed.table)}.parquet')"
        columns = duckdb.sql(f"DESCRIBE SELECT * FROM {table}").fetchall()
        months = [r[0] for r in duckdb.sql(f"SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) FROM {table}").fetchall()]
        for name, kind, *_ in columns:
            for month in [None, *months]:
                where = f"WHERE date_trunc('month', loaded_at) = DATE '{month}'" if month else ""
                values = [v for v, in duckdb.sql(f"SELECT {name} FROM {table} {where}").fetchall()]
                row, known = got[feed.table, name, month], sorted(v for v in values if v is not None)
                assert (row["n_rows"], row["n_null"]) == (len(values), len(values) - len(known))
                assert abs(row["n_distinct"] - len(set(known))) <= max(1, 0.03 * len(set(known)))
                if re.match("DOUBLE|BIGINT|INTEGER", kind) and known:
                    assert bisect_right(known, row["median"]) >= 0.49 * len(known)
                    assert len(known) - bisect_left(known, row["median"]) >= 0.49 * len(known)
                else:
                    assert row["median"] is None
                expected += 1
    assert len(got) == expected


def test_a_new_month_leaves_stored_summaries_alone(spark, sf_tiny):
    tables, profiles = Tables(spark, sf_tiny), drift.FeedProfiles(spark, work_dir(spark, "profile-test"))
    months = sorted({r["month"] for r in drift.summaries(tables["confirmed_cases"], "x").select("month").collect()})
    profiles.add_months(tables, before=months[-3])
    before = set(profiles.stored().inputFiles())
    profiles.add_months(tables)
    profiles.add_months(tables)
    after = set(profiles.stored().inputFiles())
    assert before < after
    assert all(re.search("month=(.*)/", f)[1] >= str(months[-3]) for f in after - before)
    assert profiles.stored().groupBy("feed", "month", "column_name").count().where("count > 1").isEmpty()
