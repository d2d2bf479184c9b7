"""Command-line runner for the lakehouse jobs.

    python -m cartwheel silver-rebuild --bronze PATH --silver PATH [--by-date]
    python -m cartwheel gold-rebuild --silver PATH --gold DIR [--days 2026-04-10,2026-04-11|all]
    python -m cartwheel gated-refresh --bronze PATH --silver PATH --gold DIR --report PATH
    python -m cartwheel quality-check --silver PATH --report PATH
    python -m cartwheel quality-verdict --silver PATH --verdict PATH
    python -m cartwheel maintenance --inventory DIR --out PATH [--now ISO]
    python -m cartwheel compact --source PATH --dest PATH [--target-bytes N]
    python -m cartwheel bronze-ingest --servers HOST:PORT --topic T --bronze PATH --checkpoint PATH
    python -m cartwheel silver-stream --bronze PATH --silver PATH --feed PATH --checkpoint PATH
    python -m cartwheel gold-stream --silver PATH --gold PATH --checkpoint PATH [--exact]
    python -m cartwheel dashboard --feed PATH --gold DIR --out PATH [--once]

Input tables may be given as paths or as catalog names. ``--max-files N`` bounds
a stream's micro-batch to N new files of its input.

Batch jobs exit with status 1 when the quality suite fails or the job
errors, so a scheduler sees the failure. Stream jobs run until stopped;
``--once`` processes what is available and exits.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from cartwheel.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cartwheel")
    sub = p.add_subparsers(dest="job", required=True)
    for name, args in {
        "silver-rebuild": ["bronze", "silver"],
        "gold-rebuild": ["silver", "gold"],
        "gated-refresh": ["bronze", "silver", "gold", "report"],
        "quality-check": ["silver", "report"],
        "quality-verdict": ["silver", "verdict"],
        "maintenance": ["inventory", "out"],
        "compact": ["source", "dest"],
        "bronze-ingest": ["servers", "bronze", "checkpoint"],
        "silver-stream": ["bronze", "silver", "feed", "checkpoint"],
        "gold-stream": ["silver", "gold", "checkpoint"],
        "dashboard": ["feed", "gold", "out"],
    }.items():
        job = sub.add_parser(name)
        for arg in args:
            job.add_argument(f"--{arg}", required=True)
        job.add_argument("--topic", default="shop-events")
        job.add_argument("--now", default=None)
        job.add_argument("--target-bytes", type=int, default=None)
        job.add_argument("--max-files", type=int, default=None)
        job.add_argument("--once", action="store_true")
        job.add_argument("--days", default=None)
        job.add_argument("--by-date", action="store_true")
        job.add_argument("--exact", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"cartwheel-{args.job}")
    from cartwheel.operators import maintenance
    from cartwheel.operators.quality import QualityGateError
    from cartwheel.plans import batch, lake
    from cartwheel.sources.lake import read_any
    from cartwheel.sources.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
    from cartwheel.streaming import jobs, sources

    trigger = sources.AVAILABLE_NOW if args.once else None
    try:
        if args.job == "silver-rebuild":
            batch.silver_rebuild(spark, read_any(spark, args.bronze), args.silver,
                                 partition_by_date=args.by_date)
        elif args.job == "gold-rebuild" and args.days:
            days = None if args.days == "all" else args.days.split(",")
            batch.gold_rebuild_days(spark, read_any(spark, args.silver), batch.GoldPaths(args.gold), days)
        elif args.job == "gold-rebuild":
            batch.gold_rebuild(spark, read_any(spark, args.silver), batch.GoldPaths(args.gold))
        elif args.job == "gated-refresh":
            batch.gated_refresh(spark, read_any(spark, args.bronze), args.silver,
                                batch.GoldPaths(args.gold), args.report)
        elif args.job == "quality-check":
            batch.check_quality(spark, read_any(spark, args.silver), args.report)
        elif args.job == "quality-verdict":
            batch.enforce_verdict(spark, read_any(spark, args.silver), args.verdict)
        elif args.job == "maintenance":
            now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.timezone.utc)
            if now.tzinfo is None:
                now = now.replace(tzinfo=dt.timezone.utc)
            lake.table_maintenance(spark, args.inventory, now=now).write.mode("overwrite").parquet(args.out)
        elif args.job == "compact":
            result = batch.compact_table(spark, args.source, args.dest,
                                         args.target_bytes or maintenance.TARGET_FILE_BYTES)
            print(f"files before {result.files_before}, after {result.files_after}")
        elif args.job == "bronze-ingest":
            messages = sources.broker_stream(spark, args.topic, servers=args.servers)
            jobs.bronze_ingest(spark, messages, args.bronze, args.checkpoint,
                               trigger or sources.BRONZE_TRIGGER).awaitTermination()
        elif args.job == "silver-stream":
            bronze = sources.table_stream(spark, args.bronze, BRONZE_SCHEMA, args.max_files)
            jobs.silver_stream(spark, bronze, args.silver, args.checkpoint, feed_path=args.feed,
                               trigger=trigger or sources.SILVER_TRIGGER).awaitTermination()
        elif args.job == "gold-stream":
            silver = sources.table_stream(spark, args.silver, SILVER_SCHEMA, args.max_files)
            jobs.gold_stream(spark, silver, args.gold, args.checkpoint, exact=args.exact,
                             trigger=trigger or sources.GOLD_TRIGGER).awaitTermination()
        elif args.job == "dashboard":
            batch.refresh_dashboard(spark, args.feed, batch.GoldPaths(args.gold).exports, args.out,
                                    refreshes=1 if args.once else None)
    except QualityGateError as failed:
        failed.report.show(truncate=False)
        print(str(failed), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
