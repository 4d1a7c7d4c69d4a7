"""Command line: run the whole crash report, or one analysis, over an extract.

    spark-submit crashlens/__main__.py report --input s3://bucket/extract --output s3://bucket/report
    python -m crashlens report --input /data/extract --output /data/report [--format csv]
    python -m crashlens show speeding_makes --input /data/extract
    python -m crashlens plan speeding_makes --input /data/extract

The Spark session comes from the environment (spark-submit or the defaults); on a cluster set
spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.plans.batch import ReportConfig, run_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("report", help="clean the extract once and write the ten report analyses")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet (or .csv) for each table")
    run.add_argument("--output", required=True, help="folder that gets one result folder per analysis")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the input tables")
    run.add_argument("--stage", default=None, help="folder for the cleaned copies (default: <output>/_staged)")
    run.add_argument("--reuse-staged", action="store_true", help="use existing cleaned copies instead of re-staging")
    run.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", help="file name of a table called otherwise")
    show = commands.add_parser("show", help="print the result of one analysis")
    show.add_argument("analysis", help="name of a job in crashlens.jobs, for example speeding_makes")
    show.add_argument("--input", required=True)
    show.add_argument("--rows", type=int, default=50)
    plan = commands.add_parser("plan", help="print the formatted physical plan of one analysis")
    plan.add_argument("analysis")
    plan.add_argument("--input", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    if args.command == "report":
        config = ReportConfig(input_base=args.input, output_root=args.output, input_format=args.format,
                              stage_root=args.stage, reuse_staged=args.reuse_staged, files=dict(x.split("=", 1) for x in args.file))
        run_report(spark, config).orderBy("analysis").show(truncate=False)
    elif args.command == "plan":
        getattr(jobs, args.analysis)(spark, args.input).explain("formatted")
    else:
        getattr(jobs, args.analysis)(spark, args.input).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
