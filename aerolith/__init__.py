"""aerolith: PySpark feature engineering for hourly air-quality station data.

The library turns raw station readings into a wide table of place, calendar,
rolling-mean and severity-label features, and offers the data-quality,
analytics and streaming jobs that run around that table. Everything is
expressed as DataFrame transformations so Catalyst plans it and the work
scales out with the cluster.

Layout:

- ``functions``: ``Column -> Column`` expressions (calendar, labels, compass,
  coordinate parsing, address fallback, text typing).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (bucketed time
  windows, histogram quantiles, size-checked broadcast joins, grid
  nearest-place join, holiday rule expansion, delivery de-duplication).
- ``sources``: readers and writers (Parquet, CSV dimensions and exports).
- ``plans``: end-to-end jobs and one ``(spark, root)`` query per report.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
