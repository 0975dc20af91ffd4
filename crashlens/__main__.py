"""Command line for the crash analyses and feed jobs.

    python -m crashlens list
    python -m crashlens run NAME DATA_DIR [--out PATH] [--rows N]
    python -m crashlens load-feed LANDING_DIR TABLES_DIR
    python -m crashlens apply-feed KIND TABLE_DIR FEED_PATH QUARANTINE_DIR
    python -m crashlens ingest LANDING_DIR OUT_DIR CHECKPOINT_DIR [--horizon "30 days"]

``run`` prints the first rows of an analysis, or with ``--out`` writes the full
result as parquet to PATH, which must not exist yet.  ``load-feed`` reads the
delivered CSV files under LANDING_DIR/<kind>/ into typed tables.
``apply-feed`` merges the feed lines stored as parquet at FEED_PATH into the
versioned table at TABLE_DIR.  ``ingest`` processes every feed-line file that
has landed, then stops; run it again to continue from its checkpoint.
"""

from __future__ import annotations

import argparse

from crashlens.catalog import ANALYSES
from crashlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name", choices=sorted(ANALYSES))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    load = sub.add_parser("load-feed", help="load delivered feed files into typed tables")
    load.add_argument("landing_dir")
    load.add_argument("tables_dir")
    apply = sub.add_parser("apply-feed", help="merge feed lines into a stored table as its next version")
    apply.add_argument("kind", choices=["units", "persons", "charges", "damages", "endorsements", "restrictions"])
    apply.add_argument("table_dir")
    apply.add_argument("feed_path")
    apply.add_argument("quarantine_dir")
    ingest = sub.add_parser("ingest", help="ingest landed feed-line files once, from the checkpoint on")
    ingest.add_argument("landing_dir")
    ingest.add_argument("out_dir")
    ingest.add_argument("checkpoint_dir")
    ingest.add_argument("--horizon", help="maximum redelivery delay, e.g. '30 days'")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(ANALYSES):
            print(name)
        return 0

    spark = build_session()
    if args.command == "run":
        df = ANALYSES[args.name](spark, args.data_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "load-feed":
        from crashlens.sources.feed_files import load_feed_files

        load_feed_files(spark, args.landing_dir, args.tables_dir).show(truncate=False)
    elif args.command == "apply-feed":
        from crashlens.plans.feed_jobs import apply_feed

        feed = spark.read.parquet(args.feed_path)
        merged = apply_feed(spark, args.kind, args.table_dir, feed, args.quarantine_dir)
        print(f"{args.kind}: {merged.count()} rows in the new version")
    elif args.command == "ingest":
        from crashlens.streaming import jobs

        feed = jobs.read_landing(spark, args.landing_dir, jobs.FEED_LINE_SCHEMA)
        jobs.start_feed_ingest(
            feed, args.out_dir, args.checkpoint_dir, redelivery_horizon=args.horizon
        ).awaitTermination()
        jobs.feed_ingest_totals(spark, args.out_dir).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
