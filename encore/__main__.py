"""Command line for the jobs, for `spark-submit` or `python -m encore`.

Examples:

    spark-submit encore/__main__.py report --table /data/events --output /data/reports \\
        --first 2025-01-01 --last 2025-01-31
    spark-submit encore/__main__.py ingest --kafka broker:9092 --table /data/events \\
        --checkpoint /data/checkpoints/ingest
    spark-submit encore/__main__.py publish --logs /data/log_data --kafka broker:9092
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from encore.plans import jobs, reports
from encore.schema import DEFAULT_TOPIC
from encore.session import build_session
from encore.sources.event_table import read_period
from encore.sources.topic import kafka_stream, topic_folder_stream


def _topic_args(p: argparse.ArgumentParser) -> None:
    g = p.add_mutually_exclusive_group(required=True)
    g.add_argument("--kafka", help="Kafka bootstrap servers")
    g.add_argument("--topic-folder", help="folder standing in for the topic when no broker is used")
    p.add_argument("--topic", default=DEFAULT_TOPIC)


def _offsets(text: str) -> dict[int, int]:
    """Offsets by partition, from text such as 0:1200,1:900."""
    return {int(p): int(o) for p, o in (pair.split(":") for pair in text.split(","))}


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.trigger}


def _stream_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="encore", description="Music-listening log jobs on Spark")
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("report", help="write the daily song, user and city reports as CSV")
    p.add_argument("--table", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--first")
    p.add_argument("--last")

    p = sub.add_parser("preview", help="print the first rows of each report and day in a date range")
    p.add_argument("--table", required=True)
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)
    p.add_argument("--rows", type=int, default=reports.PREVIEW_ROWS)

    p = sub.add_parser("monthly", help="write monthly top lists and leader trends")
    p.add_argument("--table", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("erase", help="write the event table anew without the personal data of listeners who cancelled")
    p.add_argument("--table", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("publish", help="publish JSON log files as wire records")
    p.add_argument("--logs", required=True)
    p.add_argument("--format", choices=["tsv", "json"], default="tsv")
    p.add_argument("--rejects")
    _topic_args(p)

    p = sub.add_parser("publish-stream", help="publish new JSON log files as they arrive")
    p.add_argument("--logs", required=True)
    p.add_argument("--rejects", required=True)
    _topic_args(p)
    _stream_args(p)

    p = sub.add_parser("ingest", help="stream the topic into the event table")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", help="take TAB and JSON records alike, and set aside what is neither")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--max-offsets", type=int, help="most records to take from Kafka in one micro-batch")
    p.add_argument("--min-partitions", type=int, help="split Kafka reads into at least this many tasks")
    _topic_args(p)
    _stream_args(p)

    p = sub.add_parser("ingest-json", help="load JSON log files into the event table")
    p.add_argument("--logs", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("ingest-json-stream", help="load new JSON log files into the event table as they arrive")
    p.add_argument("--logs", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    _stream_args(p)

    p = sub.add_parser("backfill", help="decode the topic, or a range of it, into a new event table")
    p.add_argument("--table", required=True)
    p.add_argument("--start", type=_offsets, help="first offset of each partition, as 0:1200,1:900")
    p.add_argument("--end", type=_offsets, help="offset of each partition to stop before")
    p.add_argument("--min-partitions", type=int, help="split Kafka reads into at least this many tasks")
    _topic_args(p)

    p = sub.add_parser("live", help="keep daily counts up to date from the topic")
    p.add_argument("--subject", choices=["songs", "users", "cities"], required=True)
    p.add_argument("--updates", required=True)
    _topic_args(p)
    _stream_args(p)

    p = sub.add_parser("live-sessions", help="publish listening visits as soon as they are over")
    p.add_argument("--sessions", required=True)
    p.add_argument("--late", required=True, help="where records that arrive too late are set aside")
    _topic_args(p)
    _stream_args(p)
    return ap


def _wait(spark, args, queries) -> None:
    """Wait for the streams of one job; if one of them ends or fails, all do."""
    if not args.once:
        try:
            spark.streams.awaitAnyTermination()
        finally:
            for query in queries:
                query.stop()
    for query in queries:
        query.awaitTermination()


def _records_stream(spark, args):
    if args.kafka:
        return kafka_stream(spark, args.kafka, args.topic, getattr(args, "starting_offsets", "earliest"),
                            max_offsets_per_trigger=getattr(args, "max_offsets", None),
                            min_partitions=getattr(args, "min_partitions", None))
    return topic_folder_stream(spark, args.topic_folder)


def print_preview(spark, table: str, first: str, last: str, rows: int) -> None:
    """Show the first `rows` rows of each report and day, untruncated.

    The range bounds what is printed: at most rows x 3 reports x days.
    """
    days = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    events = read_period(spark, table, first, last)
    preview = reports.report_preview(events, rows).orderBy("report", "event_date", "rank")
    preview.show(max(days, 0) * 3 * rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"encore-{args.command}")
    if args.command == "report":
        reports.daily_report_job(spark, args.table, args.output, args.first, args.last)
    elif args.command == "preview":
        print_preview(spark, args.table, args.first, args.last, args.rows)
    elif args.command == "monthly":
        reports.monthly_trend_job(spark, args.table, args.output)
    elif args.command == "erase":
        jobs.erase_cancelled_listeners(spark, args.table, args.output)
    elif args.command == "publish":
        target = jobs.TopicTarget(args.topic, args.kafka, args.topic_folder, args.format)
        jobs.publish_job(spark, args.logs, target, args.rejects)
    elif args.command == "ingest":
        from encore.streaming.ingest import start_mixed_ingest, start_topic_ingest

        records = _records_stream(spark, args)
        if args.quarantine:
            _wait(spark, args, start_mixed_ingest(records, args.table, args.quarantine, args.checkpoint, _trigger(args)))
        else:
            _wait(spark, args, [start_topic_ingest(records, args.table, args.checkpoint, _trigger(args))])
    elif args.command == "publish-stream":
        from encore.streaming.publish import start_publish_stream

        _wait(spark, args, start_publish_stream(
            spark, args.logs, args.checkpoint, args.rejects, args.kafka, args.topic_folder, args.topic, _trigger(args)))
    elif args.command == "ingest-json-stream":
        from encore.streaming.ingest import start_json_ingest

        _wait(spark, args, start_json_ingest(spark, args.logs, args.table, args.quarantine, args.checkpoint, _trigger(args)))
    elif args.command == "live-sessions":
        from encore.streaming.live_sessions import start_live_sessions

        _wait(spark, args, start_live_sessions(
            _records_stream(spark, args), args.sessions, args.late, args.checkpoint, _trigger(args)))
    elif args.command == "ingest-json":
        jobs.ingest_json_batch(spark, args.logs, args.table, args.quarantine)
    elif args.command == "backfill":
        target = jobs.TopicTarget(args.topic, args.kafka, args.topic_folder, min_partitions=args.min_partitions)
        jobs.topic_backfill(spark, target, args.table, args.start, args.end)
    elif args.command == "live":
        from encore.streaming.live_counts import start_live_counts

        start_live_counts(_records_stream(spark, args), args.subject, args.updates, args.checkpoint,
                          _trigger(args)).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
