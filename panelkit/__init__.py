"""panelkit: turn separately published entity x date feeds into one analysis panel on Spark.

The library is a set of DataFrame-to-DataFrame functions built from Spark's own
operators. ``sources`` reads and types raw feeds, ``operators`` holds the
reusable transformations (calendar, densify, de-cumulate, period totals, row ids,
quality checks), ``plans`` composes them into the panel and the jobs built on
it, ``sinks`` writes CSV, JSON and SQL exports and versioned snapshots,
``streaming`` keeps results current from feeds read as streams, and ``models``
holds the statistical jobs (forecasts, isotonic repair, interpolation,
clustering, reproduction numbers).
"""

__version__ = "0.1.0"
