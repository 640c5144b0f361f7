"""Gap-free row ids from key ranges, against a plain sort of hand-made keys."""

import random

import pytest

from panelkit.operators.ordering import rank_within, with_row_id


def _expected(rows):
    ordered = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
    return {r: i for i, r in enumerate(ordered)}


@pytest.mark.parametrize("ranges", [1, 3, 7, 50])
def test_row_ids_follow_the_sort_order(spark, ranges):
    rng = random.Random(5)
    rows = {(rng.choice([None, 1, 2, 3, 4]), rng.randrange(-500, 500) if rng.random() > 0.05 else None)
            for _ in range(2000)}
    rows = list(rows)
    df = spark.createDataFrame(rows, "a int, b bigint").repartition(5)
    got = {(r["a"], r["b"]): r["id"] for r in with_row_id(df, ["a", "b"], ranges=ranges).collect()}
    assert got == _expected(rows)


def test_row_ids_on_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "a int, b bigint")
    assert with_row_id(empty, ["a", "b"]).count() == 0
    one = spark.createDataFrame([(1, 2)], "a int, b bigint")
    assert [r["id"] for r in with_row_id(one, ["a", "b"], ranges=4).collect()] == [0]


def test_row_ids_do_not_depend_on_input_partitioning(spark):
    rows = [(d, c) for d in range(30) for c in range(40)]
    a = spark.createDataFrame(rows, "a int, b bigint").repartition(3)
    b = spark.createDataFrame(list(reversed(rows)), "a int, b bigint").repartition(11)
    ids_a = {(r["a"], r["b"]): r["id"] for r in with_row_id(a, ["a", "b"], ranges=9).collect()}
    ids_b = {(r["a"], r["b"]): r["id"] for r in with_row_id(b, ["a", "b"], ranges=9).collect()}
    assert ids_a == ids_b == _expected(rows)


@pytest.mark.parametrize("ranges", [1, 4, 13])
def test_rank_within_matches_sql_rank(spark, ranges):
    rng = random.Random(9)
    # one value shared by a third of the rows of group 1, to exercise a hot tie
    rows = [(i, 1, 0.5) for i in range(300)]
    rows += [(300 + i, rng.choice([1, 2, 3]), float(rng.randrange(0, 60))) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, g int, v double")
    got = {r["k"]: r["rank"] for r in rank_within(df, "g", "v", ranges=ranges).collect()}
    want = {}
    for k, g, v in rows:
        want[k] = 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)
    assert got == want


def test_nearest_rank_quantiles_match_sorting(spark):
    from panelkit.operators.stats import nearest_rank_quantiles
    rng = random.Random(3)
    rows = [("a", 7.0)] * 400 + [("a", float(rng.randrange(0, 1000))) for _ in range(800)]
    rows += [("b", rng.random()) for _ in range(37)] + [("b", None)] * 5 + [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p50": 0.5, "p95": 0.95, "p05": 0.05}
    got = {r["g"]: r for r in nearest_rank_quantiles(df, ["g"], "v", probs, ranges=6).collect()}
    for g in ("a", "b", "c"):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        for name, p in probs.items():
            rank = max(1, -(-n * int(p * 100) // 100))
            assert got[g][name] == values[rank - 1]
