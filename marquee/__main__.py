"""Command line: run the catalogue's batch job or any single query.

    python -m marquee report-batch --tables DIR --out DIR [--format parquet|tsv]
    python -m marquee query NAME --tables DIR --out DIR

``report-batch`` writes the 39 reports to ``<out>/<report>/`` and prints the
manifest.  ``query`` runs one job from ``marquee.jobs`` on Parquet tables and
writes its result as CSV to ``<out>/<NAME>/``.
"""

from __future__ import annotations

import argparse

from marquee import jobs
from marquee.plans.reports import run_report_batch, run_text_dump
from marquee.session import build_session
from marquee.sources.catalogue import CATALOGUE_TABLES, load_table
from marquee.sources.sinks import write_csv_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("report-batch")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    one = sub.add_parser("query")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    for p in (batch, one):
        p.add_argument("--master", default=None)
        p.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session(args.master, args.shuffle_partitions)
    if args.command == "report-batch":
        if args.format == "tsv":
            manifest = run_text_dump(spark, args.tables, args.out)
        else:
            tables = {t: load_table(spark, args.tables, t) for t in CATALOGUE_TABLES}
            manifest = run_report_batch(spark, tables, args.out)
        manifest.show(46, truncate=False)
    else:
        job = getattr(jobs, args.name)
        write_csv_report(job(spark, args.tables), f"{args.out.rstrip('/')}/{args.name}")


if __name__ == "__main__":
    main()
