"""Batch jobs that write output: star load, incremental merge, CSV exports, KPI refresh."""
