"""ordermill: turn landed order-line exports into a clean, keyed star schema on Spark.

Subpackages:
  sources    the drop zone (landing log and landed lines) and CSV export files
  functions  column expressions (dates, whitespace, region names)
  operators  DataFrame -> DataFrame steps: cleaning, star building, checks, profiles, KPIs
  plans      batch jobs that write: star load, incremental merge, exports, KPI refresh
  streaming  Structured Streaming jobs that follow the drop zone as files land
"""

__version__ = "0.1.0"
