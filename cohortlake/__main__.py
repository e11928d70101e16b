"""Command line: run the ETL, the publish, both, or the ETL as a stream.

    python -m cohortlake run \\
        --fact-path s3a://raw/incoming/ --lookup-path s3a://raw/degrees.csv \\
        --output-path s3a://processed/cohort/ --database cohort_catalog \\
        --table cohort --warehouse s3a://processed/warehouse/

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files cohortlake.zip cohortlake/__main__.py run ...``.

Exit status is non-zero when a step fails, so a scheduler can retry or alert.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from cohortlake.plans.end_to_end import RunConfig, run_end_to_end
from cohortlake.plans.etl import run_etl
from cohortlake.plans.publishing import publish
from cohortlake.plans.spec import COHORT, PHD_ONLY
from cohortlake.streaming.cohort_stream import start_cohort_stream

COHORTS = {"cohort": COHORT, "phd_only": PHD_ONLY}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__.splitlines()[0])
    steps = parser.add_subparsers(dest="step", required=True)

    def etl_arguments(p: argparse.ArgumentParser) -> None:
        p.add_argument("--fact-path", required=True, help="CSV deliveries: file, folder or glob")
        p.add_argument("--lookup-path", required=True, help="education code lookup CSV")
        p.add_argument("--output-path", required=True, help="Parquet folder, replaced")
        p.add_argument("--cohort", choices=sorted(COHORTS), default="cohort")
        p.add_argument("--infer-schema", action="store_true", help="infer CSV types instead of the declared schema")
        p.add_argument("--no-header-check", action="store_true", help="read fields by position, not checking header names")
        p.add_argument("--multiline", action="store_true", help="allow line breaks inside quoted fields")

    def publish_arguments(p: argparse.ArgumentParser, with_parquet: bool) -> None:
        if with_parquet:
            p.add_argument("--parquet-path", required=True, help="cohort Parquet folder to publish")
        p.add_argument("--database", required=True, help="database, optionally catalog.database")
        p.add_argument("--table", required=True)
        p.add_argument("--warehouse", required=True, help="table data goes under <warehouse>/<table>/")

    etl_arguments(steps.add_parser("etl", help="CSV deliveries to cohort Parquet"))
    publish_arguments(steps.add_parser("publish", help="cohort Parquet to a catalog table"), True)
    run = steps.add_parser("run", help="the ETL, then publishing its output")
    etl_arguments(run)
    publish_arguments(run, False)
    stream = steps.add_parser("stream", help="the ETL as a stream over a watched folder")
    stream.add_argument("--watch-path", required=True, help="folder deliveries are renamed into")
    stream.add_argument("--lookup-path", required=True, help="education code lookup CSV")
    stream.add_argument("--output-path", required=True, help="Parquet folder rows are appended to")
    stream.add_argument("--checkpoint-path", required=True, help="progress of the stream, kept across restarts")
    stream.add_argument("--cohort", choices=sorted(COHORTS), default="cohort")
    stream.add_argument("--trigger", default=None, help="processing interval, e.g. '5 minutes'")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"cohortlake-{args.step}").getOrCreate()
    schemas = {"fact_schema": None, "lookup_schema": None} if getattr(args, "infer_schema", False) else {}
    reading = {
        "check_header": not getattr(args, "no_header_check", False),
        "multiline": getattr(args, "multiline", False),
    }
    if args.step == "etl":
        run_etl(
            spark, args.fact_path, args.lookup_path, args.output_path, COHORTS[args.cohort],
            **schemas, **reading,
        )
    elif args.step == "publish":
        publish(spark, args.parquet_path, args.database, args.table, args.warehouse)
    elif args.step == "stream":
        query = start_cohort_stream(
            spark, args.watch_path, args.lookup_path, args.output_path, args.checkpoint_path,
            COHORTS[args.cohort], available_now=args.available_now, processing_time=args.trigger,
        )
        query.awaitTermination()
    else:
        config = RunConfig(
            args.fact_path, args.lookup_path, args.output_path,
            args.database, args.table, args.warehouse, **schemas, **reading,
        )
        run_end_to_end(spark, config, COHORTS[args.cohort])
    return 0


if __name__ == "__main__":
    sys.exit(main())
