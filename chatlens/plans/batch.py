"""Whole batch jobs: scoring, warehouse builds, the nightly run, exports and encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import gold as G
from chatlens.operators import quality, reports, scoring
from chatlens.operators.snapshot import build_snapshot
from chatlens.plans.publish import save_table
from chatlens.plans.warehouse import Warehouse, build_warehouse, load_inputs
from chatlens.schemas import VIEWER_SCHEMA
from chatlens.session import run_folder, scratch_root
from chatlens.sources import crawl, landing, sinks
from chatlens.tables import read_table


def score_chat_files(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Read raw chat with its declared schema, score every row, and replace the scored
    Parquet dataset at ``target`` (unpartitioned). Returns the stored rows."""
    inputs = load_inputs(spark, base_dir)
    return sinks.overwrite_parquet(scoring.score_chat(inputs.chat, inputs.lex), target)


def scored_target(spark: SparkSession) -> str:
    return f"{scratch_root(spark)}/scored_chat"


def score_chat_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every raw chat row and replace the scored Parquet dataset."""
    return score_chat_files(spark, base_dir, scored_target(spark))


def write_scored_parquet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite the scored dataset with this run's rows and return what was stored."""
    return score_chat_files(spark, base_dir, scored_target(spark))


def save_warehouse(w: Warehouse, root: str | None = None) -> Warehouse:
    """Overwrite all nine tables, Silver first; Gold is built from the stored Silver."""
    silver_chat = save_table(w.silver_chat, "silver_chat", root)
    silver_viewers = save_table(w.silver_viewers, "silver_viewers", root)
    tables = {
        "dim_channel": G.dim_channel(silver_chat),
        "dim_user": G.dim_user(silver_chat),
        "dim_date": G.dim_date(silver_chat),
        "dim_game": G.dim_game(silver_viewers),
        "fact_message": G.fact_message(silver_chat),
        "fact_event": G.fact_event(silver_chat),
        "fact_viewer": G.fact_viewer(silver_viewers),
    }
    saved = {name: save_table(df, name, root) for name, df in tables.items()}
    return Warehouse(silver_chat=silver_chat, silver_viewers=silver_viewers, **saved)


def table_counts(w: Warehouse) -> DataFrame:
    """(table_name, rows) for each stored table; counts come from the stored files."""
    out = None
    for name in Warehouse.TABLES:
        part = getattr(w, name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def materialize_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the two Silver and seven Gold tables from raw chat (scored) and heartbeats."""
    inputs = load_inputs(spark, base_dir)
    # Silver is saved first and Gold is built from the saved copy, so the dedup runs once.
    stored = save_warehouse(build_warehouse(inputs.chat, inputs.viewers, inputs.lex),
                            run_folder(spark, "warehouse"))
    return table_counts(stored)


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The nine tables that :func:`save_warehouse` has stored under ``root``."""
    return Warehouse(**{name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in Warehouse.TABLES})


def dashboard_reports(w: Warehouse) -> dict[str, DataFrame]:
    """The six reports of the offline dashboard by name."""
    return {
        "kpis": reports.report_kpis(w.fact_message, w.fact_event, w.dim_user, w.dim_channel, w.dim_date),
        "by_channel": reports.report_by_channel(w.fact_message, w.dim_channel),
        "daily": reports.report_daily(w.fact_message, w.dim_channel),
        "revenue": reports.report_revenue(w.fact_event, w.dim_channel),
        "raids": reports.report_raids(w.fact_event, w.dim_channel),
        "peak_viewers": reports.report_peak_viewers(w.fact_viewer),
    }


def refresh_reports(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Compute the six reports from the tables stored under ``root`` alone, write each in its order
    to ``<target>/<name>``, and return the stored reports."""
    stored = {}
    for name, report in dashboard_reports(load_warehouse(spark, root)).items():
        stored[name] = sinks.overwrite_parquet(report, f"{target.rstrip('/')}/{name}")
    return stored


def reports_from_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the warehouse, refresh the reports from it, and list every number in them but the
    mean scores."""
    inputs = load_inputs(spark, base_dir)
    root = run_folder(spark, "warehouse")
    save_warehouse(build_warehouse(inputs.chat, inputs.viewers, inputs.lex), root)
    return reports.report_values(refresh_reports(spark, root, f"{root}/reports"))


def snapshot_of(w: Warehouse, note: str = "") -> DataFrame:
    return build_snapshot(*dashboard_reports(w).values(), note)


def publish_snapshot(checks: DataFrame, snapshot: DataFrame, path: str) -> bool:
    """Write the snapshot document only if every data check passed. Returns whether it was
    published; a failed check leaves any earlier document in place."""
    try:
        quality.assert_passed(checks)
    except quality.QualityGateError:
        return False
    sinks.write_snapshot(snapshot, path)
    return True


def nightly_warehouse_build(spark: SparkSession, base_dir: str, root: str,
                            note: str = "nightly build") -> tuple[DataFrame, bool]:
    """The daily batch path: score raw chat into the scored dataset, build and store Silver and
    Gold from it, run the eight checks, and publish the snapshot only if all pass.

    Returns the check results (over the stored tables) and whether the snapshot was published.
    """
    inputs = load_inputs(spark, base_dir)
    scored = sinks.overwrite_parquet(scoring.score_chat(inputs.chat, inputs.lex),
                                     f"{root}/scored_chat")
    stored = save_warehouse(build_warehouse(scored, inputs.viewers, None), root)
    checks = save_table(quality.quality_report(stored.star()), "quality_report", root)
    published = publish_snapshot(checks, snapshot_of(stored, note), f"{root}/snapshot")
    return checks, published


def nightly_warehouse_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the nightly batch path and return its eight check results."""
    checks, _ = nightly_warehouse_build(spark, base_dir, run_folder(spark, "nightly"))
    return checks


def export_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the snapshot; publish it under the scratch root only if the checks pass."""
    inputs = load_inputs(spark, base_dir)
    w = build_warehouse(inputs.chat, inputs.viewers, inputs.lex, reuse=True, stage_messages=True)
    snap = snapshot_of(w, "offline dashboard snapshot")
    publish_snapshot(quality.quality_report(w.star()), snap, run_folder(spark, "snapshot"))
    return snap


def write_jsonl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats written as ordered JSON lines, then read back with line numbers."""
    beats = read_table(spark, base_dir, "viewer_beats")
    order = [F.asc_nulls_first("channel"), F.col("ts"), F.col("viewer_count"), F.col("game"), F.col("title")]
    path = sinks.write_jsonl(beats, run_folder(spark, "jsonl"), order)
    return sinks.read_jsonl_numbered(spark, path, VIEWER_SCHEMA)


def encode_keyed_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat rows as keyed stream messages, in time order per key."""
    return sinks.encode_keyed_records(read_table(spark, base_dir, "chat_log"))


def stream_replay_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed messages numbered per key in time order, written in that order for the producer."""
    msgs = sinks.replay_messages(read_table(spark, base_dir, "chat_log"))
    path = run_folder(spark, "replay")
    msgs.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def serialize_event_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed chat line's event payload as JSON text."""
    return landing.event_info_text(read_table(spark, base_dir, "landing_lines"))


def read_chat_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat records parsed from the landed-lines table (same rules as reading the files)."""
    return landing.parse_chat(landing.chat_file_lines(read_table(spark, base_dir, "landing_lines")))


def read_viewer_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats parsed from the landed-lines table (same rules as reading the files)."""
    return landing.parse_viewers(landing.viewer_file_lines(read_table(spark, base_dir, "landing_lines")))


def crawl_landing_job(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Fields and JSON types of all landed records. Unreadable lines go to folder ``quarantine``, by default a new one
    under the scratch root."""
    return crawl.crawl(read_table(spark, base_dir, "landing_lines"), quarantine or run_folder(spark, "quarantine"))
