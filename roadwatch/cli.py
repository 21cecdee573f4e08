"""Command line: run the enforcement job on a cluster with spark-submit.

    spark-submit roadwatch/cli.py batch INPUT OUT_DIR [--lines] [--strict] [--state-in DIR] [--state-out DIR]
    spark-submit roadwatch/cli.py stream INPUT OUT_DIR CHECKPOINT_DIR [--lines] [--strict] [--once]

``batch`` reads INPUT once (a Parquet report table, or with ``--lines`` a
folder of raw feed files) and writes speedfines.csv, avgspeedfines.csv and
accidents.csv into OUT_DIR, replacing earlier outputs; ``--state-in`` and
``--state-out`` chain daily runs through the per-vehicle state.  ``stream`` watches
INPUT for new files and appends the three outputs, checkpointing under
CHECKPOINT_DIR; ``--once`` processes what is there and stops.
"""

from __future__ import annotations

import argparse
import sys

from roadwatch.plans.jobs import run_lines_job, run_parquet_job
from roadwatch.session import get_session
from roadwatch.sources.reports import report_stream
from roadwatch.streaming.batches import raw_line_stream, start_enforcement_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadwatch", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="mode", required=True)
    batch = sub.add_parser("batch", help="one pass over stored input")
    batch.add_argument("input")
    batch.add_argument("out_dir")
    batch.add_argument("--lines", action="store_true", help="INPUT is a folder of raw feed files")
    batch.add_argument("--strict", action="store_true", help="fail on any invalid raw line")
    batch.add_argument("--state-in", default=None, help="per-vehicle state saved by the run before")
    batch.add_argument("--state-out", default=None, help="new folder for the state after this run")
    stream = sub.add_parser("stream", help="continuous processing of landing files")
    stream.add_argument("input")
    stream.add_argument("out_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("--lines", action="store_true", help="INPUT receives raw feed files")
    stream.add_argument("--strict", action="store_true", help="fail on any invalid raw line")
    stream.add_argument("--once", action="store_true", help="process available files, then stop")
    args = parser.parse_args(argv)

    spark = get_session("roadwatch")
    if args.mode == "batch":
        job = run_lines_job if args.lines else run_parquet_job
        options = {"state_in": args.state_in, "state_out": args.state_out}
        if args.lines:
            options["strict"] = args.strict
        for row in job(spark, args.input, args.out_dir, **options).collect():
            print(f"{row.output}\t{row.rows}")
        return 0

    stream_of = raw_line_stream if args.lines else report_stream
    start_enforcement_job(stream_of(spark, args.input), args.out_dir, args.checkpoint_dir,
                          available_now=args.once, strict=args.strict).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
