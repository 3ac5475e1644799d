"""Command line: reports and the source audit over given tables, and jobs that keep lasting tables.

    python -m smogwatch.cli report monthly_trends /data/air --out /data/out/trends
    python -m smogwatch.cli audit /data/air                  # exit status 1 if a source fails
    python -m smogwatch.cli ingest /data/air /data/tables --sources openaq airnow
    python -m smogwatch.cli backfill /data/archive /data/tables --locations 7 9 --start 2025-01-01
    python -m smogwatch.cli drain /data/tables               # drain the topic once into alerts
    python -m smogwatch.cli refresh-trends /data/tables
    python -m smogwatch.cli refresh-region /data/air /data/tables --box -125 24 -66 50
    python -m smogwatch.cli export alert_geojson /data/air /data/out/alerts.geojson

``ingest`` to ``refresh-region`` keep the tables ``readings``, ``topic``, ``alerts`` and ``trends`` of the folder that
they name. ``ingest`` and ``drain`` remember what they have read, so they can be run again at any time or kept running.
On a cluster, zip the package and run ``spark-submit --py-files smogwatch.zip smogwatch/cli.py`` with the same
arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from datetime import date

from pyspark.sql import SparkSession

from smogwatch import schemas
from smogwatch.functions.aqi import ALERT_AQI
from smogwatch.operators.quality import DEFAULT_BOX
from smogwatch.plans import alerts, analysis, jobs, providers, readings, topic
from smogwatch.plans.streams import PAYLOAD_FILE
from smogwatch.session import read_table, use_utc
from smogwatch.sources import archive, tables
from smogwatch.sources.topic import TOPIC, read_topic_stream
from smogwatch.streaming.alerts import DEDUP_WINDOW, start_alert_stream
from smogwatch.streaming.ingest import read_payload_stream, start_ingest_stream

log = logging.getLogger("smogwatch")


def _queries(module) -> dict:
    """The module's own ``(spark, data_dir)`` query functions."""
    out = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


# Queries that give one document, as text in one row.
DOCUMENTS = {"alert_geojson": alerts.alert_geojson, "alert_geojson_compact": alerts.alert_geojson_compact,
             "station_geojson": readings.station_geojson, "summary_document": alerts.summary_document}
REPORTS = {k: v for m in (readings, alerts, analysis, providers, topic) for k, v in _queries(m).items()}


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    df = REPORTS[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(truncate=False)
    return 0


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    return providers.audit_exit_code(providers.source_audit(spark, args.data_dir))


def export(spark: SparkSession, args: argparse.Namespace) -> int:
    row = DOCUMENTS[args.name](spark, args.data_dir).first()
    tables.write_text(spark, args.file, row[0])
    return 0


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    cat = jobs.Catalog(args.tables)
    follow = args.follow is not None
    start_ingest_stream(read_payload_stream(spark, args.data_dir, file_name=PAYLOAD_FILE),
                        read_table(spark, args.data_dir, "source_settings"), cat.readings, f"{cat.checkpoints}/ingest",
                        once=not follow, interval=f"{args.follow} seconds" if follow else None, box=args.box,
                        sources=args.sources, topic_path=cat.topic).awaitTermination()
    return 0


def refresh_region(spark: SparkSession, args: argparse.Namespace) -> int:
    payloads = tables.spread_small(read_table(spark, args.data_dir, "provider_payloads"))
    jobs.regional_refresh_job(spark, payloads, read_table(spark, args.data_dir, "source_settings"),
                              jobs.Catalog(args.tables), args.sources, args.box)
    return 0


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    cat = jobs.Catalog(args.tables)
    chosen = (args.locations, args.start, args.end)
    _, written, empty = jobs.backfill(spark, archive.read_archive_dir(spark, args.archive, *chosen), cat.readings)
    broken = archive.unreadable_files(spark, args.archive, *chosen)
    jobs.report_empty_files(spark, empty.unionByName(broken), cat, written)
    return 0


def drain(spark: SparkSession, args: argparse.Namespace) -> int:
    cat = jobs.Catalog(args.tables)
    messages = read_topic_stream(spark, cat.topic, bootstrap=args.bootstrap, topic=args.topic, starting=args.start)
    follow = args.follow is not None
    start_alert_stream(messages, cat.alerts, f"{cat.checkpoints}/alerts", once=not follow,
                       interval=f"{args.follow} seconds" if follow else None, threshold=args.threshold,
                       dedup_window=args.window).awaitTermination()
    return 0


def refresh_trends(spark: SparkSession, args: argparse.Namespace) -> int:
    cat = jobs.Catalog(args.tables)
    written = jobs.refresh_trends(spark, tables.read_rows(spark, cat.readings, schemas.READINGS), cat.trends)
    log.info("wrote %d trend rows", written)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smogwatch")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(run, help_text: str, *folders: str) -> argparse.ArgumentParser:
        added = sub.add_parser(run.__name__.replace("_", "-"), help=help_text)
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(folder)
        return added

    p = command(report, "run a query and write or show its rows")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("data_dir")
    p.add_argument("--out", help="parquet folder to write; shows 20 rows when omitted")
    command(audit, "judge each provider by its newest response", "data_dir")
    p = command(export, "write a map's or the dashboard's document as one file")
    p.add_argument("name", choices=sorted(DOCUMENTS))
    p.add_argument("data_dir")
    p.add_argument("file")
    corners = ("MIN_LON", "MIN_LAT", "MAX_LON", "MAX_LAT")
    p = command(ingest, "add newly landed provider responses to the history and the topic", "data_dir", "tables")
    p.add_argument("--sources", nargs="+", help="providers to take; all configured ones when omitted")
    p.add_argument("--box", nargs=4, type=float, metavar=corners)
    p.add_argument("--follow", type=int, metavar="SECONDS", help="keep running, with a batch at this interval")
    p = command(refresh_region, "replace history and alerts with a region's landed readings", "data_dir", "tables")
    p.add_argument("--sources", nargs="+", default=["openaq", "airnow"])
    p.add_argument("--box", nargs=4, type=float, metavar=corners, default=DEFAULT_BOX)
    p = command(backfill, "add archive day files to the history", "archive", "tables")
    p.add_argument("--locations", nargs="+")
    p.add_argument("--start", type=date.fromisoformat, help="first day")
    p.add_argument("--end", type=date.fromisoformat, help="last day")
    p = command(drain, "raise alerts from the topic", "tables")
    p.add_argument("--bootstrap", help="Kafka servers; the topic folder among the tables when omitted")
    p.add_argument("--topic", default=TOPIC)
    p.add_argument("--start", choices=["earliest", "latest"], default="earliest", help="where a first run starts")
    p.add_argument("--threshold", type=int, default=ALERT_AQI, help="AQI from which a reading raises an alert")
    p.add_argument("--window", default=DEDUP_WINDOW, help="how long equal alerts of a sensor are held back")
    p.add_argument("--follow", type=int, metavar="SECONDS", help="keep running, with a batch at this interval")
    command(refresh_trends, "rebuild the monthly trends of the history", "tables")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"smogwatch-{args.command}").getOrCreate()
    use_utc(spark)
    return args.run(spark, args)


if __name__ == "__main__":
    sys.exit(main())
