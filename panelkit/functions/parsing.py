"""Column expressions that turn the publisher's raw text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.spec import DATE_FORMATS, MEASURE_TYPE, TIMESTAMP_FORMATS

# A code is written as digits, optionally followed by a decimal point and zeros
# (`11001` or `11001.0`), with outer blanks ignored.
CODE_PATTERN = r"^([0-9]+)(\.0+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code(c: Column | str) -> Column:
    """Commune code text -> BIGINT; anything that is not an integer spelling -> NULL.

    One anchored regular expression both validates the spelling and extracts the
    digits; no match gives the empty string, which becomes NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), CODE_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def _shape(c: Column, fmt: str) -> Column:
    """True when the text has the length and separators of the pattern `fmt`."""
    cond = F.length(c) == len(fmt)
    for i, ch in enumerate(fmt):
        if not ch.isalpha():
            cond = cond & (F.substring(c, i + 1, 1) == ch)
    return cond


def parse_date(c: Column | str, date_formats=DATE_FORMATS,
               timestamp_formats=TIMESTAMP_FORMATS) -> Column:
    """Date text in any of the accepted spellings -> DATE, dropping a time of day.

    Text that matches no spelling, or names a day that does not exist, becomes
    NULL. The spellings have fixed lengths and separator positions, so each value
    is parsed once, with the one pattern its shape allows, instead of trying
    every pattern in turn (a failed parse is costly).
    """
    c = _col(c)
    expr = None
    for fmt in date_formats:
        parsed = F.try_to_date(c, fmt)
        expr = F.when(_shape(c, fmt), parsed) if expr is None else expr.when(_shape(c, fmt), parsed)
    for fmt in timestamp_formats:
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
        expr = F.when(_shape(c, fmt), parsed) if expr is None else expr.when(_shape(c, fmt), parsed)
    return expr


def parse_date_strict(c: Column | str, date_formats=DATE_FORMATS,
                      timestamp_formats=TIMESTAMP_FORMATS) -> Column:
    """Like `parse_date`, but text that is present and unparseable fails the job.

    For columns where a bad value means the whole input is wrong (the report
    dates themselves) rather than one unusable row.
    """
    c = _col(c)
    parsed = parse_date(c, date_formats, timestamp_formats)
    message = F.concat(F.lit("unparseable date: "), c)
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message).cast("date")).otherwise(parsed)


def date_spelling(c: Column | str) -> Column:
    """Classify how a date text is written: iso, day_first, iso_time, bad or null."""
    c = _col(c)
    iso, day_first, iso_time = "yyyy-MM-dd", "dd-MM-yyyy", "yyyy-MM-dd HH:mm:ss"
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(_shape(c, iso) & F.try_to_date(c, iso).isNotNull(), F.lit("iso"))
        .when(_shape(c, day_first) & F.try_to_date(c, day_first).isNotNull(), F.lit("day_first"))
        .when(_shape(c, iso_time) & F.try_to_timestamp(c, F.lit(iso_time)).isNotNull(), F.lit("iso_time"))
        .otherwise(F.lit("bad"))
    )


def to_measure(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    """A raw numeric value -> the wide decimal used while computing (NaN -> NULL)."""
    return _col(c).try_cast(data_type)


# Accented letters folded to their base letter when names are compared.
ACCENTED = "áéíóúüñàèìòùâêîôûäëïöçÁÉÍÓÚÜÑÀÈÌÒÙÂÊÎÔÛÄËÏÖÇ"
UNACCENTED = "aeiouunaeiouaeiouaeiocAEIOUUNAEIOUAEIOUAEIOC"


def fold_name(c: Column | str) -> Column:
    """Normalise a place name for comparison: trim, lower case, strip accents (ñ -> n)."""
    return F.lower(F.translate(F.trim(_col(c)), ACCENTED, UNACCENTED))
