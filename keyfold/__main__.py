"""Run one batch job over a folder of tables: ``python -m keyfold JOB TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are shown; with it the whole result is written as
Parquet to a new folder. ``--list`` prints the job names. Raw text files are first
loaded as line tables with ``--stage NAME=PATH ... --into TABLES_DIR``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyfold.jobs import batch_jobs
from keyfold.session import LOCAL_SETTINGS, apply_cluster_settings
from keyfold.sources.tables import stage_line_files


def cli_session() -> SparkSession:
    """The session to run in, on the master given by ``spark-submit`` or the environment.

    Without any master setting the job runs locally on every core with few shuffle
    partitions; on a cluster the settings for large inputs are applied. The web UI
    stays off either way.
    """
    spark = SparkSession.builder.appName("keyfold").config("spark.ui.enabled", "false").getOrCreate()
    if spark.conf.get("spark.master", "local[*]").startswith("local"):
        for key, value in LOCAL_SETTINGS.items():
            spark.conf.set(key, value)
        return spark
    return apply_cluster_settings(spark)


def main(argv: list[str] | None = None) -> int:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="python -m keyfold", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--stage", nargs="+", metavar="NAME=PATH", help="load text files as line tables")
    parser.add_argument("--into", help="folder that receives the staged line tables")
    args = parser.parse_args(argv)
    if args.stage:
        if not args.into:
            parser.error("--stage needs --into")
        sources = dict(item.split("=", 1) for item in args.stage)
        stage_line_files(cli_session(), sources, args.into)
        return 0
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    spark = cli_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
