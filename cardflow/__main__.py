"""Command line for the jobs a team schedules.

    python -m cardflow load-csv   --input PATH --table ROOT [--stored PARQUET] [--on-invalid fail]
    python -m cardflow ingest     --table ROOT --checkpoint DIR (--kafka SERVERS --topic NAME | --topic-dir DIR)
                                  [--max-per-batch N] [--once] [--skip-failed-batches]
                                  [--jdbc-url URL [--jdbc-table NAME] [--jdbc-driver CLASS] [--jdbc-user NAME]]
    python -m cardflow publish    --input PATH --rejects DIR (--kafka SERVERS --topic NAME | --topic-dir DIR)
    python -m cardflow import     --table ROOT --jdbc-url URL [--jdbc-table NAME] [--jdbc-driver CLASS] [--jdbc-user NAME]
                                  [--zone ZONE]
    python -m cardflow compact    --table ROOT
    python -m cardflow report     --tables DIR --name hourly_volume --output DIR

The session comes from ``spark-submit`` (master, resources and
``spark.checkpoint.dir`` are deployment settings). A database password is read
from the environment variable ``JDBC_PASSWORD``.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("cardflow").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def load_csv(args) -> dict:
    from cardflow.plans.csv_jobs import load_csv_files

    spark = _session()
    earlier = spark.read.parquet(args.stored).select("id") if args.stored else None
    r = load_csv_files(spark, args.input, args.table, earlier=earlier, on_invalid=args.on_invalid)
    return {"load_id": r.load_id, "stored": r.stored_count, "rejected": r.rejected_count}


def _jdbc_table(spark: SparkSession, args):
    from cardflow.sinks.jdbc import JdbcTable

    options = {"stringtype": "unspecified"} if args.jdbc_url.startswith("jdbc:postgresql:") else {}
    return JdbcTable(spark, args.jdbc_url, args.jdbc_table, args.jdbc_user, os.environ.get("JDBC_PASSWORD"), args.jdbc_driver, options)


def publish(args) -> dict:
    from cardflow.plans.publish import publish_csv_files
    from cardflow.sources.topic import publish_kafka, write_topic

    def send(messages):
        if args.kafka:
            publish_kafka(messages, args.kafka, args.topic)
        else:
            write_topic(messages, args.topic_dir)

    return publish_csv_files(_session(), args.input, send, args.rejects)


def import_table(args) -> dict:
    from cardflow.plans.table_import import import_table
    from cardflow.sinks.table import TransactionTable

    spark = _session()
    result = import_table(_jdbc_table(spark, args), TransactionTable(spark, args.table), args.zone)
    return {"source_rows": result.source_rows, "written": result.written}


def ingest(args) -> dict:
    from cardflow.sinks.table import RejectsTable, TransactionTable
    from cardflow.sources.topic import read_kafka_stream, read_topic_stream
    from cardflow.streaming.ingest import BatchLog, TopicIngest, run_to_end

    spark = _session()
    if args.kafka:
        source = read_kafka_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_per_batch)
    else:
        source = read_topic_stream(spark, args.topic_dir, args.max_per_batch)
    earlier = spark.read.parquet(args.stored).select("id") if args.stored else None
    job = TopicIngest(
        spark,
        TransactionTable(spark, args.table),
        RejectsTable(spark, f"{args.table}_rejects"),
        BatchLog(spark, f"{args.table}_batches"),
        earlier=earlier,
        on_error="skip" if args.skip_failed_batches else "raise",
    )
    if args.jdbc_url:
        mirror = _jdbc_table(spark, args)
        mirror.create_if_absent()
        job.mirrors.append(mirror)
    trigger = {"availableNow": True} if args.once else None
    query = job.start(source, args.checkpoint, trigger=trigger)
    if args.once:
        run_to_end(query)
    else:
        query.awaitTermination()
    return {"query": str(query.id)}


def compact(args) -> dict:
    from cardflow.sinks.layout import compact as compact_table

    return {"version": compact_table(_session(), args.table)}


def report(args) -> dict:
    import importlib

    spark = _session()
    for module in ("analytics", "estimates", "lookups", "models", "topic_jobs", "csv_jobs"):
        fn = getattr(importlib.import_module(f"cardflow.plans.{module}"), args.name, None)
        if fn is not None:
            fn(spark, args.tables).write.parquet(args.output)
            return {"report": args.name, "output": args.output}
    raise SystemExit(f"unknown report {args.name!r}")


def _add_jdbc(parser: argparse.ArgumentParser, required: bool = False) -> None:
    parser.add_argument("--jdbc-url", required=required)
    parser.add_argument("--jdbc-table", default="transactions")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--jdbc-user")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cardflow")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("load-csv")
    a.add_argument("--input", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--stored")
    a.add_argument("--on-invalid", default="quarantine", choices=["quarantine", "fail"])
    a.set_defaults(run=load_csv)
    b = sub.add_parser("ingest")
    b.add_argument("--table", required=True)
    b.add_argument("--checkpoint", required=True)
    b.add_argument("--kafka")
    b.add_argument("--topic")
    b.add_argument("--topic-dir")
    b.add_argument("--stored")
    b.add_argument("--max-per-batch", type=int)
    b.add_argument("--once", action="store_true")
    b.add_argument("--skip-failed-batches", action="store_true")
    _add_jdbc(b)
    b.set_defaults(run=ingest)
    e = sub.add_parser("publish")
    e.add_argument("--input", required=True)
    e.add_argument("--rejects", required=True)
    e.add_argument("--kafka")
    e.add_argument("--topic")
    e.add_argument("--topic-dir")
    e.set_defaults(run=publish)
    f = sub.add_parser("import")
    f.add_argument("--table", required=True)
    f.add_argument("--zone", default="UTC")
    _add_jdbc(f, required=True)
    f.set_defaults(run=import_table)
    c = sub.add_parser("compact")
    c.add_argument("--table", required=True)
    c.set_defaults(run=compact)
    d = sub.add_parser("report")
    d.add_argument("--tables", required=True)
    d.add_argument("--name", required=True)
    d.add_argument("--output", required=True)
    d.set_defaults(run=report)
    args = p.parse_args(argv)
    print(json.dumps(args.run(args)))


if __name__ == "__main__":
    main(sys.argv[1:])
