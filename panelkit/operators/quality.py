"""Data quality operators: profiles, contract checks, duplicate and orphan keys, diffs.

All are single aggregations (or an anti join against the dimension) and return
small report tables; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from panelkit.operators.joins import join_small, pin_small
from panelkit.spec import ColumnRule


def _type_name(t: DataType) -> str:
    return t.simpleString()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, non_null count and the table's row count."""
    aggs = [F.count("*").alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{_type_name(df.schema[c].dataType)}', _nn_{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, data_type, non_null)", "_rows AS rows")


def _violation_exprs(rule: ColumnRule) -> list[tuple[str, F.Column]]:
    c = F.col(rule.name)
    checks = []
    if rule.not_null:
        checks.append(("not_null", c.isNull()))
    if rule.max_length is not None:
        checks.append(("max_length", F.char_length(c) > rule.max_length))
    if rule.numeric is not None:
        precision, scale = rule.numeric
        limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
        value = c.cast("decimal(38,10)")
        too_wide = F.abs(value) >= limit
        too_fine = value != F.round(value, scale)
        checks.append(("numeric", too_wide | too_fine))
    if rule.sql_type == "INTEGER":
        checks.append(("integer", (c < F.lit(-2 ** 31)) | (c > F.lit(2 ** 31 - 1))))
    return checks


def contract_violations(df: DataFrame, contract: tuple[ColumnRule, ...]) -> DataFrame:
    """Rows breaking each column rule of a declared table: (column_name, rule, violations).

    Rules: not_null, max_length (characters), numeric (integer digits or scale
    beyond NUMERIC(p,s)), integer (outside 32 bits) and unique for the primary
    key. One aggregation computes every count; rules without violations are left out.
    """
    present = [r for r in contract if r.name in df.columns]
    pairs = []
    aggs = []
    for rule in present:
        for name, broken in _violation_exprs(rule):
            aggs.append(F.count_if(F.coalesce(broken, F.lit(False))).alias(f"_v{len(pairs)}"))
            pairs.append((rule.name, name))
    counts = df.agg(*aggs) if aggs else None
    parts = []
    if counts is not None:
        stack = ", ".join(f"'{col}', '{rule}', _v{i}" for i, (col, rule) in enumerate(pairs))
        parts.append(counts.selectExpr(f"stack({len(pairs)}, {stack}) AS (column_name, rule, violations)"))
    for rule in present:
        if rule.primary_key:
            dup = (df.groupBy(rule.name).count().where(F.col("count") > 1)
                   .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
                   .select(F.lit(rule.name).alias("column_name"), F.lit("unique").alias("rule"),
                           F.col("violations").cast("bigint")))
            parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once: keys plus the row count."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """(duplicate_groups, extra_rows) over whole rows, NULLs equal to NULLs.

    Rows are counted by a hash first, so that tasks hold one number per row. Only rows whose hash
    occurs again are compared whole; grouping treats NULLs as equal and is partial per task, so a row
    repeated many times never lands in one task as many rows.
    """
    row_hash = F.xxhash64(*df.columns).alias("_hash")
    again = pin_small(df.groupBy(row_hash).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash"))
    groups = join_small(df.select("*", row_hash), again, "_hash", "left_semi") \
        .groupBy(*df.columns).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return groups.agg(
        F.count("*").cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def snapshot_diff(new: DataFrame, old: DataFrame, label: str = "change") -> DataFrame:
    """Rows added and removed between two versions, as multisets (equal rows cancel one for one).

    Each version is computed once: its rows count 1 or -1, and what is left of a row's sum is its change.
    """
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    left = both.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias(label)
    return left.select(change, *new.columns, F.explode(F.sequence(F.lit(1), F.abs("_n")))).select(label, *new.columns)
