"""Publishing the panel: the refresh job, exports, change detection and keyed merges.

The refresh materialises the panel once (checkpoint in the shared folder) and
then feeds every consumer from that copy: ids, validation, the diff against
the last published version and the three exports. A new version is written
only when the rows changed, and it becomes visible only when its commit row is
appended, last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.joins import pin
from panelkit.operators.quality import contract_violations, duplicate_keys, snapshot_diff as _diff
from panelkit.operators.ordering import with_row_id
from panelkit.plans.core import numbered_panel
from panelkit.plans.panel import build_panel, panel_sources
from panelkit.session import work_dir
from panelkit.sinks import exports
from panelkit.sinks.digests import changed_rows, write_with_digests
from panelkit.sinks.single_file import csv_records, file_sha256, join_parts
from panelkit.sinks.tables import merge_by_key, merge_latest_revisions
from panelkit.sinks.versions import VersionStore
from panelkit.sources.feeds import kept_rows
from panelkit.sources.landed import source_freshness
from panelkit.sources.tables import Tables

K, D = spec.KEY, spec.DATE
PUBLISHED_SCHEMA = (("id", "bigint"),) + spec.PANEL_SCHEMA
# The earlier release used by the change-detection jobs: rows loaded before this time.
EARLIER_RELEASE = "2022-07-01 00:00:00"
REFRESH_RUN_TIME = "2022-12-31 12:00:00"


def published_table(panel: DataFrame) -> DataFrame:
    """The panel as published: id first, gap-free in order of fecha then codigo_comuna."""
    return numbered_panel(panel)


def _published(spark: SparkSession, base_dir: str) -> DataFrame:
    return pin(published_table(build_panel(panel_sources(spark, base_dir)))).df


def _old_and_new_panels(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    src = panel_sources(spark, base_dir)
    old = build_panel(src.released(EARLIER_RELEASE, inclusive=False))
    new = build_panel(src)
    return old, new


# Change detection ----------------------------------------------------------------------------

def diff_counts(new: DataFrame, old: DataFrame | None) -> tuple[int, int]:
    """(rows_added, rows_removed) between two versions compared as multisets."""
    if old is None:
        return new.count(), 0
    counts = {r["change"]: r["n"] for r in _diff(new, old.select(*new.columns)).groupBy("change")
              .agg(F.count("*").alias("n")).collect()}
    return counts.get("added", 0), counts.get("removed", 0)


@dataclass
class PublishResult:
    published: bool
    rows_added: int
    rows_removed: int
    version_path: str | None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.published, self.rows_added, self.rows_removed)],
                                     "published boolean, rows_added bigint, rows_removed bigint")


def write_exports(published: DataFrame, folder: str) -> None:
    """CSV, JSON array and SQL script of the published table below `folder`."""
    exports.write_csv(published, f"{folder}/csv")
    exports.write_json_array(published, f"{folder}/json")
    exports.write_sql_script(exports.sql_script(published), f"{folder}/sql")


def publish_if_changed(store: VersionStore, published: DataFrame, label: str,
                       compare: list[str] | None = None, reports: dict[str, DataFrame] | None = None,
                       with_exports: bool = True) -> PublishResult:
    """Write a new version only when the rows (without id) differ from the last committed one.

    The version holds the rows (Parquet), the exports and the run's reports;
    the commit row, carrying the run label, is appended last.
    """
    compare = compare or [c for c in published.columns if c != "id"]
    last = store.read_latest()
    added, removed = diff_counts(published.select(*compare), None if last is None else last.select(*compare))
    if added == 0 and removed == 0:
        return PublishResult(False, 0, 0, None)
    version, path = store.new_version_path()
    published.write.parquet(f"{path}/data")
    if with_exports:
        write_exports(published, f"{path}/exports")
    for name, report in (reports or {}).items():
        report.write.parquet(f"{path}/reports/{name}")
    store.commit(version, path, label, published.count(), info=f"added={added} removed={removed}")
    return PublishResult(True, added, removed, path)


# The scheduled refresh -----------------------------------------------------------------------

@dataclass
class RefreshResult:
    published: DataFrame
    freshness: DataFrame
    violations: DataFrame
    duplicates: DataFrame
    publish: PublishResult


def refresh(spark: SparkSession, base_dir: str, target: str, now: str = REFRESH_RUN_TIME,
            label: str | None = None) -> RefreshResult:
    """Check feed freshness, build and validate the panel, export it and publish it if it changed."""
    freshness = source_freshness(Tables(spark, base_dir)[spec.LANDED_FILES_TABLE], now)
    published = _published(spark, base_dir)
    violations = contract_violations(published, spec.PUBLISHED_CONTRACT)
    duplicates = duplicate_keys(published, [K, D])
    store = VersionStore(spark, target)
    result = publish_if_changed(store, published, label or f"refresh {now}",
                                reports={"freshness": freshness, "violations": violations, "duplicates": duplicates})
    return RefreshResult(published, freshness, violations, duplicates, result)


def panel_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the refresh into a new target folder and return the published table."""
    return refresh(spark, base_dir, work_dir(spark, "refresh")).published


# Exports -------------------------------------------------------------------------------------

def panel_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the published table as CSV and return it read back from the file."""
    path = f"{work_dir(spark, 'csv')}/casos.csv"
    exports.write_csv(_published(spark, base_dir), path)
    return exports.read_csv(spark, path, spec.PANEL_SCHEMA)


def panel_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the published table as one JSON array and return its objects read back."""
    path = f"{work_dir(spark, 'json')}/casos.json"
    exports.write_json_array(_published(spark, base_dir), path)
    return exports.read_json_array(spark, path, spec.PANEL_SCHEMA)


def panel_sql_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the SQL script that recreates table casos and return its statements."""
    statements = pin(exports.sql_script(_published(spark, base_dir))).df
    exports.write_sql_script(statements, f"{work_dir(spark, 'sql')}/casos.sql")
    return statements


def write_release_files(published: DataFrame, folder: str) -> DataFrame:
    """panel.csv, panel.json and panel.sql in `folder`, each one complete file: (file, n_rows, bytes, sha256).

    Rows are counted in the finished files. An unchanged panel gives the same bytes again.
    """
    spark = published.sparkSession
    parts = work_dir(spark, "release-parts")
    write_exports(published, parts)
    sizes = {f"panel.{kind}": join_parts(spark, f"{parts}/{kind}", f"{folder}/panel.{kind}") for kind in ("csv", "json", "sql")}
    rows = {"panel.csv": csv_records(spark, f"{folder}/panel.csv") - 1,  # without the header
            "panel.json": exports.read_json_array(spark, f"{folder}/panel.json", spec.PANEL_SCHEMA).count(),
            "panel.sql": exports.inserted_rows(spark, f"{folder}/panel.sql")}
    files = spark.createDataFrame([(name, rows[name], size) for name, size in sizes.items()], "file string, n_rows bigint, bytes bigint")
    return files.join(file_sha256(spark, [f"{folder}/{name}" for name in sizes]), "file")


def panel_release_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release the panel as one CSV, one JSON and one SQL file, with what a downloader needs to check them."""
    return write_release_files(_published(spark, base_dir), work_dir(spark, "release"))


def sql_insert_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id ranges that each INSERT statement of the script carries."""
    return exports.insert_batches(_published(spark, base_dir))


def write_gap_exports(panel: DataFrame, folder: str) -> None:
    """CSV, JSON and SQL script of a panel in the compatibility layout below `folder`.

    The missing date of a gap is written as 0: bare in CSV and JSON, in quotes in SQL.
    Rows keep the order of their report (calendar_date), then commune.
    """
    numbered = with_row_id(panel, ["calendar_date", K]).select("id", *spec.PANEL_COLUMNS)
    dated = pin(numbered.withColumn(D, F.coalesce(F.date_format(D, "yyyy-MM-dd"), F.lit("0")))).df
    exports.write_csv(dated, f"{folder}/csv")
    exports.write_sql_script(exports.sql_script(dated), f"{folder}/sql")
    number_or_text = F.when(F.col(D) == "0", F.parse_json(F.lit("0"))).otherwise(F.col(D).cast("variant"))
    exports.write_json_array(dated.withColumn(D, number_or_text), f"{folder}/json")


def gap_compat_exports(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the compatibility layout as CSV, JSON and SQL and return the CSV file read back, dates as text."""
    folder = folder or work_dir(spark, "gap-exports")
    panel = pin(build_panel(panel_sources(spark, base_dir), stamp_gaps=False)).df
    write_gap_exports(panel, folder)
    return exports.read_csv(spark, f"{folder}/csv", tuple((n, "string" if n == D else t) for n, t in spec.PANEL_SCHEMA))


# Comparing releases --------------------------------------------------------------------------

def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows added and removed between the earlier release's panel and today's."""
    old, new = _old_and_new_panels(spark, base_dir)
    return _diff(new, old)


def stored_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same changes between two stored versions, reading only the months and communes whose digests differ."""
    folder, panels = work_dir(spark, "versions"), _old_and_new_panels(spark, base_dir)
    for name, panel in zip(("old", "new"), panels):
        write_with_digests(panel, f"{folder}/{name}", [F.year(D), F.month(D), F.pmod(F.col(K), F.lit(4))])
    return changed_rows(f"{folder}/old", f"{folder}/new", panels[1])


def publish_if_changed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the earlier release's panel, then today's only if it differs; report the decision."""
    old, new = (pin(p).df for p in _old_and_new_panels(spark, base_dir))  # counted, compared and written
    store = VersionStore(spark, work_dir(spark, "publish"))
    publish_if_changed(store, old, f"release before {EARLIER_RELEASE}", with_exports=False)
    return publish_if_changed(store, new, "current release", with_exports=False).as_frame(spark)


def panel_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge today's panel into a stored panel holding the earlier release; rows with their action."""
    old, new = _old_and_new_panels(spark, base_dir)
    store = VersionStore(spark, work_dir(spark, "upsert"))
    merge_by_key(store, old, [K, D], "earlier release")
    return merge_by_key(store, new, [K, D], "current release")


def latest_revision_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the confirmed feed, release window by release window, into a keyed table of current revisions."""
    rows = kept_rows(spark, base_dir, spec.CONFIRMED).select(K, D, "casos_confirmados", spec.LOADED_AT)
    store = VersionStore(spark, work_dir(spark, "revisions"))
    earlier = F.coalesce(F.col(spec.LOADED_AT) < F.lit(EARLIER_RELEASE).cast("timestamp"), F.lit(True))
    merge_latest_revisions(store, rows.where(earlier), [K, D], "casos_confirmados")
    table = merge_latest_revisions(store, rows.where(~earlier), [K, D], "casos_confirmados")
    return table.select(K, D, "casos_confirmados", spec.LOADED_AT, "n_releases")
