"""Text exports of the published table: CSV, a JSON array and a SQL script.

Rows are rendered to text by column expressions and written with
``write.text`` after a global sort on the id, so the part files, read in name
order, concatenate into one valid document. No row passes through the driver,
and no file is ever rewritten by re-reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType

from panelkit import spec

_SORT = "_sort"


def _ordered_text(lines: DataFrame, path: str) -> None:
    """Write (sort key, line) rows as text, globally ordered by the key."""
    lines.orderBy(_SORT).select("value").write.mode("errorifexists").text(path)


def _plain(c: Column, dtype) -> Column:
    """A value as plain text: decimals without exponent, dates as yyyy-MM-dd."""
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


# CSV -----------------------------------------------------------------------------------------

def csv_field(c: Column, dtype) -> Column:
    """A CSV field: quoted, with quotes doubled, when it holds a comma, quote or line break."""
    text = _plain(c, dtype)
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str, id_col: str = "id") -> None:
    """CSV with a header whose first cell is empty (the id column), rows in id order.

    Nothing is trimmed, apostrophes and Unicode are written unchanged.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c != id_col]
    header = ",".join([""] + cols)
    fields = [csv_field(F.col(id_col), df.schema[id_col].dataType)] + \
             [csv_field(F.col(c), df.schema[c].dataType) for c in cols]
    rows = df.select(F.col(id_col).cast("bigint").alias(_SORT), F.concat_ws(",", *fields).alias("value"))
    head = spark.createDataFrame([(-1, header)], f"{_SORT} bigint, value string")
    _ordered_text(head.unionByName(rows), path)


def read_csv(spark: SparkSession, path: str, schema: tuple[tuple[str, str], ...], id_col: str = "id") -> DataFrame:
    """Read an exported CSV back, typed; the unnamed first column becomes `id_col`."""
    raw = (spark.read.option("header", False).option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    names = [id_col] + [name for name, _ in schema]
    raw = raw.toDF(*names)
    rows = raw.where(~(F.coalesce(F.col(id_col), F.lit("")) == "") | (F.col(names[1]) != names[1]))
    types = dict([(id_col, "bigint")] + list(schema))
    return rows.select(*[F.col(n).cast(types[n]).alias(n) for n in names])


# JSON ----------------------------------------------------------------------------------------

def write_json_array(df: DataFrame, path: str, order_col: str = "id") -> None:
    """One JSON array of row objects (without the order column), rows in order.

    Lines are '[', one object per line with a leading comma on all but the
    first, then ']'. An empty table gives '[' and ']'. The first id comes from one
    aggregate, so the rows are never gathered to decide where commas go.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c != order_col]
    obj = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    first_id = df.agg(F.min(order_col)).scalar()
    line = F.when(F.col(order_col) == first_id, obj).otherwise(F.concat(F.lit(","), obj))
    lines = df.select(F.col(order_col).cast("bigint").alias(_SORT), line.alias("value"))
    edges = spark.createDataFrame([(-(2 ** 62), "["), (2 ** 62, "]")], f"{_SORT} bigint, value string")
    _ordered_text(edges.unionByName(lines), path)


def read_json_array(spark: SparkSession, path: str, schema: tuple[tuple[str, str], ...]) -> DataFrame:
    """Read an exported JSON array back, typed."""
    ddl = ", ".join(f"`{n}` {'string' if t == 'date' else t}" for n, t in schema)
    text = spark.read.text(path).where(~F.col("value").isin("[", "]"))
    obj = F.regexp_replace(F.col("value"), r"^,", "")
    parsed = text.select(F.from_json(obj, ddl).alias("r")).select("r.*")
    return parsed.select(*[F.col(n).cast(t).alias(n) for n, t in schema])


# SQL script ----------------------------------------------------------------------------------

def sql_literal(c: Column, dtype, apostrophes: str = "double") -> Column:
    """A value as a SQL literal: numbers bare, text and dates single-quoted, NULL as NULL.

    apostrophes='double' escapes a quote by doubling it; 'space' replaces it by a
    space, for consumers of the compatibility script format.
    """
    if isinstance(dtype, (IntegralType, DecimalType)) or dtype.typeName() in ("double", "float"):
        return F.coalesce(c.cast("string"), F.lit("NULL"))
    text = _plain(c, dtype)
    escaped = F.replace(text, F.lit("'"), F.lit("''" if apostrophes == "double" else " "))
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("NULL"))


def create_table_sql(table: str, contract: tuple[spec.ColumnRule, ...]) -> str:
    cols = []
    for rule in contract:
        decl = f"{rule.name} {rule.sql_type}"
        if rule.not_null:
            decl += " NOT NULL"
        if rule.primary_key:
            decl += " PRIMARY KEY"
        cols.append(decl)
    return f"CREATE TABLE {table} ({', '.join(cols)});"


def sql_script(df: DataFrame, table: str = spec.PUBLISHED_TABLE,
               contract: tuple[spec.ColumnRule, ...] = spec.PUBLISHED_CONTRACT,
               batch_rows: int = spec.INSERT_BATCH_ROWS, id_col: str = "id",
               apostrophes: str = "double") -> DataFrame:
    """The statements of a script that drops, creates and fills `table`: (seq, statement, rows_in_statement).

    Rows are grouped into batches of `batch_rows` consecutive ids; each batch
    becomes one INSERT. A batch holds a fixed number of rows, so collecting its
    tuples into one statement is bounded whatever the table size.
    """
    spark = df.sparkSession
    cols = [r.name for r in contract]
    tuple_text = F.concat(F.lit("("), F.concat_ws(",", *[sql_literal(F.col(c), df.schema[c].dataType, apostrophes)
                                                         for c in cols]), F.lit(")"))
    rows = df.select(F.floor(F.col(id_col) / F.lit(batch_rows)).cast("bigint").alias("_batch"),
                     F.col(id_col).alias("_id"), tuple_text.alias("_t"))
    prefix = f"INSERT INTO {table} ({', '.join(f'`{c}`' for c in cols)}) VALUES "
    batches = rows.groupBy("_batch").agg(
        F.array_sort(F.collect_list(F.struct("_id", "_t"))).alias("_rows"), F.count("*").alias("_n"))
    inserts = batches.select(
        (F.col("_batch") + 2).cast("bigint").alias("seq"),
        F.concat(F.lit(prefix), F.array_join(F.transform("_rows", lambda r: r["_t"]), ","), F.lit(";")).alias("statement"),
        F.col("_n").cast("int").alias("rows_in_statement"),
    )
    ddl = spark.createDataFrame(
        [(0, f"DROP TABLE IF EXISTS {table};", 0), (1, create_table_sql(table, contract), 0)],
        "seq bigint, statement string, rows_in_statement int")
    return ddl.unionByName(inserts)


def write_sql_script(statements: DataFrame, path: str) -> None:
    """Write the statements in seq order, one per line."""
    _ordered_text(statements.select(F.col("seq").alias(_SORT), F.col("statement").alias("value")), path)


def inserted_rows(spark: SparkSession, path: str) -> int:
    """How many rows a written script inserts: the tuples of its INSERT statements, brackets within text left out."""
    statements = spark.read.option("lineSep", ";\n").text(path).where(F.col("value").startswith("INSERT"))
    values = F.regexp_replace(F.regexp_replace("value", "'[^']*'", ""), r"^[^)]*\) VALUES ", "")
    return statements.agg(F.coalesce(F.sum(F.regexp_count(values, F.lit(r"\("))), F.lit(0))).first()[0]


def insert_batches(published: DataFrame, batch_rows: int = spec.INSERT_BATCH_ROWS, id_col: str = "id") -> DataFrame:
    """The batches of consecutive ids that the INSERT statements carry."""
    return published.groupBy(F.floor(F.col(id_col) / F.lit(batch_rows)).cast("bigint").alias("batch")).agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"), F.count("*").cast("int").alias("n_rows"))
