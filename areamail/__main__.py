r"""Command line: run the daily mailing, mail corrected records or write the extract.

    spark-submit --py-files areamail.zip areamail/__main__.py mailing-run \
        --tables /data/tables --out /shared/mailing --date 2025-10-01
    python -m areamail extract --tables /data/tables --out /shared/extract.parquet
    python -m areamail resend-corrected --tables /data/tables --out /shared/mailing --returned /shared/returned --date 2025-10-02

The session comes from ``spark-submit`` (or a local one when run with plain Python).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import SparkSession

from areamail import config
from areamail.plans import run
from areamail.plans.corrections import resend_corrected
from areamail.plans.extract import mailing_extract
from areamail.session import tune_session
from areamail.sources.tables import read_member_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="areamail", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("mailing-run", "extract", "resend-corrected"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        cmd.add_argument("--out", required=True, help="Parquet path (extract) or output folder")
        cmd.add_argument("--date", type=dt.date.fromisoformat, default=config.DEFAULT_RUN_DATE)
    sub.choices["mailing-run"].add_argument("--only-recorded", action="store_true",
                                            help="see only enrollment rows recorded by the run date")
    sub.choices["mailing-run"].add_argument("--open-ended-only", action="store_true",
                                            help="leave out members whose enrollment already has an end date")
    sub.choices["mailing-run"].add_argument("--exclude-group-plans", action="store_true",
                                            help="leave out enrollments in employer group plans")
    sub.choices["resend-corrected"].add_argument("--returned", required=True, help="folder with the corrected error files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("areamail").getOrCreate()
    tune_session(spark)
    tables = read_member_tables(spark, args.tables)
    cfg = config.RunConfig(run_date=args.date)
    if args.command == "extract":
        mailing_extract(tables, cfg).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "resend-corrected":
        sent = resend_corrected(spark, args.returned, tables.enrollment, run.Locations(args.out), cfg)
        for row in sent.groupBy("file_name").count().orderBy("file_name").collect():
            print(json.dumps({"file_name": row["file_name"], "n_rows": row["count"]}))
        return
    cfg = replace(cfg, open_ended_only=args.open_ended_only, exclude_group_plans=args.exclude_group_plans)
    manifest = run.mailing_run(spark, tables, run.Locations(args.out), cfg, only_recorded=args.only_recorded)
    for row in manifest.collect():
        print(json.dumps(row.asDict()))


if __name__ == "__main__":
    main()
