"""Batch jobs that build the star from the drop zone and write it.

``star_load`` rebuilds everything from all accepted landings, checks keys before writing and
publishes the seven tables plus the quarantine as one new generation of the store.
``incremental_star_upsert`` builds up to a cutoff, then merges later landings by appending
only what they add. The exports and the KPI refresh write what reporting tools read.

The cleaned lines feed seven tables, the quarantine and the audit, so they are staged once in the
shared checkpoint folder. A load writes its tables to a generation nobody sees yet, checks and
counts those, and then publishes or deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.concurrency import run_concurrently
from ordermill.operators import kpis, star, validation
from ordermill.operators.cleaning import clean_lines
from ordermill.plans.sinks import write_csv, write_parquet
from ordermill.plans.store import Commit, StarStore, output_root
from ordermill.schema import (
    DEVIATION,
    DIM_GEOGRAPHY,
    FACT_ORDER_HEADER,
    FACT_ORDER_LINEITEM,
    GEO_COLUMNS,
    GEO_KEY,
    QUARANTINE_ORDER_COLUMNS,
    STAR_COLUMNS,
    STAR_TABLES,
)
from ordermill.sources import csv_files, drop_zone
from ordermill.staging import staged

QUARANTINE_PARTITION = "source_file"


def quarantine_rows(keyed: DataFrame) -> DataFrame:
    """Rejected lines: the 38 order columns as cleaned, deviation, geography key, reason and
    source file."""
    return keyed.where(F.col(star.QUARANTINED)).select(
        *QUARANTINE_ORDER_COLUMNS,
        DEVIATION,
        GEO_KEY,
        F.col(star.REASON).alias("_reason"),
        F.col("file_name").alias("_src_file"),
    )


def write_quarantine(rejected: DataFrame, path: str, whole: bool = False) -> int:
    """One header CSV folder per source file that has rejected lines. Each replaces that file's
    earlier output only, or, with ``whole``, all together replace all earlier output."""
    return write_csv(rejected.withColumn(QUARANTINE_PARTITION, F.col("_src_file")), path, QUARANTINE_PARTITION, whole)


def _staged_star(spark: SparkSession, tables_dir: str) -> star.Star:
    t = drop_zone.read_tables(spark, tables_dir)
    return _star_of(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])


def _star_of(lines: DataFrame, place_names: DataFrame) -> star.Star:
    return star.staged_star(clean_lines(lines, place_names), also=[*QUARANTINE_ORDER_COLUMNS, DEVIATION])


def _stops_load(findings: DataFrame) -> bool:
    """Whether key findings forbid publishing. Files repeat lines, so repeated line-item keys
    are expected, and so are orphan foreign keys; any other finding means a broken build."""
    expected = (F.col("check") == "foreign") | ((F.col("table_name") == FACT_ORDER_LINEITEM) & F.col("key_value").isNotNull())
    return not findings.where(~expected).isEmpty()


def _record(frame: DataFrame, path: str, run_id: str, **about: object) -> None:
    """Add the rows of one run to a log, in a folder of its own as other runs may write, too."""
    about["run_id"] = run_id
    now = F.lit(dt.datetime.now()).cast("timestamp_ntz")
    frame.withColumns({**{k: F.lit(v) for k, v in about.items()}, "run_at": now}).write.parquet(f"{path}/run={run_id}")


def _rows(spark: SparkSession, name_col: str, rows: dict[str, int], extra: dict | None = None) -> DataFrame:
    """A small result table of per-table counts gathered by the job."""
    data = [(k, int(v), *(extra or {}).values()) for k, v in rows.items()]
    schema = f"{name_col} string, rows bigint" + "".join(f", {k} boolean" for k in (extra or {}))
    return spark.createDataFrame(data, schema)


def star_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every accepted landing, clean, key, quarantine, build and check the star, then
    publish it and the quarantine as one new generation unless a key finding forbids it.

    Returns table_name, rows (as built) and written for the seven tables and 'quarantine'.
    When a finding forbids it nothing is written and earlier output stays current. Either way
    all findings are appended to ``<root>/_findings`` and the counts to ``<root>/_audit``.
    """
    built = _staged_star(spark, tables_dir)
    written, _, counts = _publish(built, output_root(spark, out_dir))
    return _rows(spark, "table_name", counts, {"written": written})


def _row_counts(audit: DataFrame) -> dict[str, int]:
    """Rows of the seven tables as built, and of the quarantine, from the counts of a load."""
    counts = {r.stage: r.rows for r in audit.collect()}
    return {**{n: counts[n] for n in STAR_TABLES}, "quarantine": counts["quarantined"]}


def _publish(built: star.Star, root: str) -> tuple[bool, str, dict[str, int]]:
    """Write the star and its quarantine as a new generation, check its keys, record findings and
    counts, and publish it unless a finding forbids it; then it is deleted again. Returns whether
    it was published, the run's id and the rows by table."""
    spark = built.keyed.sparkSession
    store = StarStore(spark, f"{root}/star")
    generation, run_id = store.new_generation(), uuid.uuid4().hex
    store.write_batch(generation, 1, built.tables)
    tables = store.read(_staged(generation, 1))
    findings, audit = run_concurrently(
        [
            lambda: validation.star_integrity_report(tables),
            lambda: staged(validation.load_audit_counts(star.Star(tables, built.keyed)), "audit-counts"),
        ]
    )
    ok = not _stops_load(findings)
    _record(findings, f"{root}/_findings", run_id=run_id)
    _record(audit, f"{root}/_audit", run_id=run_id, written=ok)
    if ok:
        write_quarantine(quarantine_rows(built.keyed), f"{root}/star/{generation}/quarantine")
        store.commit(generation, 1, "load")
    else:
        store.discard(generation)
    return ok, run_id, _row_counts(audit)


#: City of each zip code that lines carried in the wrong column, as reviewed.
REVIEWED_CITIES = {"95758": "Elk Grove", "91732": "El Monte"}


def quarantine_release(
    spark: SparkSession, tables_dir: str, corrections: dict[str, str] = REVIEWED_CITIES, out_dir: str | None = None
) -> DataFrame:
    """Give lines held back for an unknown city the city that ``corrections`` has for their zip
    code, and publish the star and the remaining quarantine as ``star_load`` does.

    Released lines count as clean, so one can become the first line of its order, customer or
    product. Lines with a bad date stay. Each released line is appended to ``<root>/_released``
    with its old and new city. Returns table_name, rows_before and rows_after for the seven tables
    and 'quarantine'.
    """
    root = output_root(spark, out_dir)
    held = _staged_star(spark, tables_dir)
    corrected = star.release_corrected(held.keyed, corrections)
    released = star.star_from_keyed(corrected.drop(star.OLD_CITY), held.tables[DIM_GEOGRAPHY])
    written, run_id, after = _publish(released, root)
    changes = corrected.where(F.col(star.OLD_CITY).isNotNull()).select(
        "drop_id", "line_no", "customer_zipcode", star.OLD_CITY, F.col("customer_city").alias("new_city")
    )
    _record(changes, f"{root}/_released", run_id=run_id, written=written)
    before = _row_counts(validation.load_audit_counts(held))
    rows = [(name, before[name], after[name]) for name in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def csv_folder_to_star(spark: SparkSession, folder: str, place_names: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Build and publish the whole star from the CSV files in a drop folder, as ``star_load`` does
    from a landing log; files count in the order of their names.

    Returns the order headers with their five place columns, whether or not a key finding kept
    the star from being written. A folder without ``.csv`` files gives no rows and writes nothing.
    """
    lines = csv_files.drop_folder_lines(spark, folder)
    built = _star_of(lines, place_names)
    if csv_files.listed_files(spark, folder):
        _publish(built, output_root(spark, out_dir))
    orders = kpis.with_places(built.tables[FACT_ORDER_HEADER], built.tables[DIM_GEOGRAPHY])
    return orders.select(*STAR_COLUMNS[FACT_ORDER_HEADER], *GEO_COLUMNS)


def quarantine_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected lines as header CSV, one folder per source file with rejects, and
    return them."""
    root = output_root(spark, out_dir)
    built = _staged_star(spark, tables_dir)
    rejected = quarantine_rows(built.keyed)
    write_quarantine(rejected, f"{root}/quarantine", whole=True)
    return rejected


def load_audit_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines read, quarantined and clean, and rows per star table; appended to
    ``<root>/_audit`` as the counts of a run that wrote nothing."""
    counts = staged(validation.load_audit_counts(_staged_star(spark, tables_dir)), "audit-counts")
    _record(counts, f"{output_root(spark, out_dir)}/_audit", run_id=uuid.uuid4().hex, written=False)
    return counts


def star_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each built star table as a header CSV folder named after it (also when key
    checks find problems; the export is for inspection). Returns table_name, rows."""
    root = output_root(spark, out_dir)
    built = _staged_star(spark, tables_dir)
    rows = run_concurrently([lambda n=name: write_csv(built.tables[n], f"{root}/csv/{n}") for name in STAR_TABLES])
    written = dict(zip(STAR_TABLES, rows))
    return _rows(spark, "table_name", written)


KPI_NAMES = ["on_time_rate", "late_risk_distribution", "lead_time_trend", "order_volume_by_market"]


def kpi_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    orders = kpis.with_places(tables[FACT_ORDER_HEADER], tables[DIM_GEOGRAPHY])
    return {
        "on_time_rate": kpis.on_time_rate(orders),
        "late_risk_distribution": kpis.late_risk_distribution(orders),
        "lead_time_trend": kpis.lead_time_trend(orders),
        "order_volume_by_market": kpis.order_volume_by_market(orders),
    }


def kpi_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the four delivery KPI tables from the built star, replace their written copies
    under ``<root>/kpi``, and return kpi, rows."""
    root = output_root(spark, out_dir)
    built = _staged_star(spark, tables_dir)
    tables = kpi_tables(built.tables)
    rows = run_concurrently([lambda n=name, d=df: write_parquet(d, f"{root}/kpi/{n}") for name, df in tables.items()])
    written = dict(zip(tables, rows))
    return _rows(spark, "kpi", written)


# -- incremental merge -------------------------------------------------------------------------


def middle_landing_time(landed_files: DataFrame, order_lines: DataFrame):
    """landed_at of the middle accepted landing: a default cutoff that splits the zone."""
    listing = drop_zone.drop_zone_listing(landed_files, order_lines)
    n = listing.count()
    if n == 0:
        return None
    return listing.where(F.col("seq") == (n + 1) // 2).first().landed_at


def incremental_star_upsert(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build the star from landings up to ``cutoff``, then merge later landings into it.

    Batch 1 holds the build; batch 2 only the rows the later landings add (new geography
    members with the next keys, new dimension keys, new headers, all new line items). Each
    batch is published unless a key finding on the tables it completes forbids it. The default
    cutoff is the middle landing. Returns table_name, rows after the merge; the result does
    not depend on the cutoff.
    """
    t = drop_zone.read_tables(spark, tables_dir)
    if cutoff is None:
        cutoff = middle_landing_time(t["landed_files"], t["order_lines"])
    lines = drop_zone.accepted_lines(t["order_lines"], t["landed_files"])
    before = F.col("landed_at") <= F.lit(cutoff) if cutoff is not None else F.lit(True)
    store = StarStore(spark, f"{output_root(spark, out_dir)}/upsert")
    generation = store.new_generation()

    keyed, dim = star.keyed_from_lines(lines.where(before), t["place_names"])
    base = star.star_from_keyed(staged(keyed, "keyed-lines"), dim)
    store.write_batch(generation, 1, base.tables)
    built = store.read(_staged(generation, 1))
    if not _stops_load(validation.star_integrity_report(built)):
        store.commit(generation, 1, "load")

    added, _ = star.star_additions(built, lines.where(~before), t["place_names"])
    store.write_batch(generation, 2, added)
    merged = store.read(_staged(generation, 2))
    if not _stops_load(validation.star_integrity_report(merged)):
        store.commit(generation, 2, "merge")
    counts = {r.table_name: r.rows for r in validation.table_counts(merged).collect()}
    return _rows(spark, "table_name", {n: counts[n] for n in STAR_TABLES})


def _staged(generation: str, batch: int) -> Commit:
    """A view of a generation up to ``batch`` whether or not it is committed yet."""
    return Commit(version=0, generation=generation, batch=batch)
