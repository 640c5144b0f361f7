"""Declared names, types and contracts of the commune feeds and the published panel.

The feed and column names are those of the publisher's files; they live only here
so the operators can stay generic over entity, date and measure columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Entity key and report date of every commune-level table.
KEY = "codigo_comuna"
DATE = "fecha"
LOADED_AT = "loaded_at"

# Decimal types used while computing: wide enough for any running total.
MEASURE_TYPE = "decimal(18,1)"
AREA_TYPE = "decimal(18,2)"

# Date spellings accepted in the feeds, tried in this order; a time of day is dropped.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss",)

# Quarantine reasons, in the order they are tested.
REASON_UNKNOWN_CODE = "unknown_code"
REASON_BAD_DATE = "bad_date"
REASON_INVALID_QUANTITY = "invalid_quantity"
REASON_OUTSIDE_DIMENSION = "outside_dimension"


@dataclass(frozen=True)
class FactFeed:
    """A commune x date feed: its table, measure column and how the measure behaves.

    kind is 'cumulative' (a running total), 'snapshot' (a level on that date)
    or 'flow' (an additive daily quantity).
    """

    table: str
    measure: str
    kind: str


CONFIRMED = FactFeed("confirmed_cases", "casos_confirmados", "cumulative")
ACTIVE = FactFeed("active_cases", "casos_activos", "snapshot")
FATAL = FactFeed("fatal_cases", "casos_fallecidos", "snapshot")
VACCINATIONS = FactFeed("vaccinations", "cantidad", "flow")

CASE_FEEDS = (CONFIRMED, ACTIVE, FATAL)
FACT_FEEDS = (CONFIRMED, ACTIVE, FATAL, VACCINATIONS)

DIMENSION_TABLE = "communes"
LANDED_FILES_TABLE = "landed_files"

# Dose kinds as the dose feed spells them in its `dosis` column, in panel column order.
DOSE_KINDS = ("primera_dosis", "segunda_dosis", "dosis_refuerzo", "cuarta_dosis", "unica_dosis")

# Raw column layout of the fact feeds, as landed.
FACT_RAW_COLUMNS = ("region", "codigo_region", "comuna", "codigo_comuna", "poblacion", "fecha")

# Columns of the commune dimension with their types.
DIMENSION_COLUMNS = (
    ("codigo_comuna", "bigint"),
    ("comuna", "string"),
    ("region", "string"),
    ("codigo_region", "int"),
    ("poblacion", MEASURE_TYPE),
    ("superficie_km2", AREA_TYPE),
)

# The panel: descriptive columns, then measures in join order.
PANEL_DESCRIPTIVE = (
    ("region", "string"),
    ("codigo_region", "int"),
    ("superficie_km2", AREA_TYPE),
    ("poblacion", MEASURE_TYPE),
    ("fecha", "date"),
    ("codigo_comuna", "bigint"),
    ("comuna", "string"),
)
PANEL_MEASURES = ("casos_confirmados", "casos_diarios", "casos_activos", "casos_fallecidos") + DOSE_KINDS
PANEL_SCHEMA = PANEL_DESCRIPTIVE + tuple((m, MEASURE_TYPE) for m in PANEL_MEASURES)
PANEL_COLUMNS = tuple(name for name, _ in PANEL_SCHEMA)


@dataclass(frozen=True)
class ColumnRule:
    """One column of the published table as declared in its CREATE TABLE statement."""

    name: str
    sql_type: str          # e.g. "VARCHAR(41)", "NUMERIC(8,1)", "INTEGER", "DATE"
    not_null: bool = True
    primary_key: bool = False

    @property
    def max_length(self) -> int | None:
        if self.sql_type.startswith("VARCHAR("):
            return int(self.sql_type[len("VARCHAR("):-1])
        return None

    @property
    def numeric(self) -> tuple[int, int] | None:
        if self.sql_type.startswith("NUMERIC("):
            precision, scale = self.sql_type[len("NUMERIC("):-1].split(",")
            return int(precision), int(scale)
        return None


# Declaration of the published table `casos`, in column order; every column is NOT NULL.
PUBLISHED_TABLE = "casos"
PUBLISHED_CONTRACT = (
    ColumnRule("id", "INTEGER", primary_key=True),
    ColumnRule("region", "VARCHAR(41)"),
    ColumnRule("codigo_region", "INTEGER"),
    ColumnRule("superficie_km2", "NUMERIC(9,2)"),
    ColumnRule("poblacion", "NUMERIC(8,1)"),
    ColumnRule("fecha", "DATE"),
    ColumnRule("codigo_comuna", "INTEGER"),
    ColumnRule("comuna", "VARCHAR(20)"),
    ColumnRule("casos_confirmados", "NUMERIC(8,1)"),
    ColumnRule("casos_diarios", "NUMERIC(6,1)"),
    ColumnRule("casos_activos", "NUMERIC(6,1)"),
    ColumnRule("casos_fallecidos", "NUMERIC(6,1)"),
    ColumnRule("primera_dosis", "NUMERIC(7,1)"),
    ColumnRule("segunda_dosis", "NUMERIC(7,1)"),
    ColumnRule("dosis_refuerzo", "NUMERIC(7,1)"),
    ColumnRule("cuarta_dosis", "NUMERIC(6,1)"),
    ColumnRule("unica_dosis", "NUMERIC(6,1)"),
)

# Rows per INSERT statement of the SQL script export.
INSERT_BATCH_ROWS = 1001
