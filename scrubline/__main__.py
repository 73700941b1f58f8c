"""Command line: run the de-identification stream or any job.

    python -m scrubline deidentify --config DIR (--topic-dir DIR | --kafka SERVERS --topic NAME)
                                   (--target DIR | --remote URI) [--format FORMAT] [--once] [--quarantine]
    python -m scrubline compact --table PATH
    python -m scrubline erase --table PATH --ids PATH
    python -m scrubline job NAME --data DIR --out PATH

``--config`` holds ``schema_fields.parquet`` and ``transform_steps.parquet``.
``deidentify`` runs continuously, or with ``--once`` processes everything
unread and stops (a daily load).  Tables written with ``--format snapshots``
can be compacted, and ``erase`` removes the patients whose ``PatientId`` is in
the Parquet folder ``--ids``; both may run beside the stream.  ``job`` runs one job of
``scrubline.plans.jobs`` over a folder of input tables and writes its result
as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from scrubline.operators.schema import load_declared_schema
from scrubline.operators.transforms import steps_from_table
from scrubline.session import build_session
from scrubline.sinks.snapshots import compact_table, erase_rows
from scrubline.sources.topic import TopicSpec
from scrubline.streaming.append import TABLE_FORMATS, TableTarget, make_target
from scrubline.streaming.pipeline import BOUNDED, run_pipeline, run_to_end


def _deidentify(spark, args) -> None:
    schema = load_declared_schema(spark.read.parquet(f"{args.config}/schema_fields.parquet"))
    steps = steps_from_table(spark.read.parquet(f"{args.config}/transform_steps.parquet"))
    if args.kafka:
        source = TopicSpec.kafka(args.kafka, args.topic)
    else:
        source = TopicSpec.files(args.topic_dir)
    target = make_target("remote" if args.remote else "local", args.remote or args.target, args.format)
    side = None
    if args.quarantine:
        side = (
            make_target("remote", args.remote.rstrip("/") + "_quarantine")
            if args.remote
            else TableTarget.local(args.target, table="quarantine", checkpoints="quarantine_checkpoints")
        )
    queries = run_pipeline(spark, source, schema, steps, target, BOUNDED if args.once else None, side)
    if args.once:
        run_to_end(queries)
    else:
        spark.streams.awaitAnyTermination()


def _erase(spark, args) -> None:
    remaining = erase_rows(spark, args.table, spark.read.parquet(args.ids), "PatientId")
    if remaining:
        print("Delete these folders to complete the erasure:", *remaining, sep="\n")


def _job(spark, args) -> None:
    from scrubline.plans import jobs

    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        raise SystemExit(f"no job named {args.name!r}")
    fn(spark, args.data).write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scrubline")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("deidentify", help="decode, filter and mask the topic into a checkpointed table")
    d.add_argument("--config", required=True)
    src = d.add_mutually_exclusive_group(required=True)
    src.add_argument("--topic-dir")
    src.add_argument("--kafka")
    d.add_argument("--topic")
    dst = d.add_mutually_exclusive_group(required=True)
    dst.add_argument("--target")
    dst.add_argument("--remote")
    d.add_argument("--format", choices=TABLE_FORMATS, default="parquet")
    d.add_argument("--once", action="store_true")
    d.add_argument("--quarantine", action="store_true", help="keep dropped messages, with the reason, in a side table")
    c = sub.add_parser("compact", help="rewrite a table's small files into few large ones")
    c.add_argument("--table", required=True)
    e = sub.add_parser("erase", help="remove listed patients from a table")
    e.add_argument("--table", required=True)
    e.add_argument("--ids", required=True)
    j = sub.add_parser("job", help="run one job over a folder of input tables")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "deidentify" and args.kafka and not args.topic:
        parser.error("--kafka needs --topic")
    spark = build_session("scrubline")
    if args.command == "deidentify":
        _deidentify(spark, args)
    elif args.command == "compact":
        compact_table(spark, args.table)
    elif args.command == "erase":
        _erase(spark, args)
    else:
        _job(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
