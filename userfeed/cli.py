"""Run the daily job, the backfill or the report archive from the command line.

The tables are read as ``<tables>/<name>.parquet`` (or ``<tables>/<name>``),
and outputs go under ``--warehouse``, a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m userfeed", description=__doc__)
    parser.add_argument("job", choices=["daily", "backfill", "report"])
    parser.add_argument("--tables", required=True, help="folder holding payloads, user_history, summary_archive")
    parser.add_argument("--warehouse", required=True, help="output root shared by the cluster")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=None, help="run date, yyyy-MM-dd")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from userfeed.plans.backfill import backfill_history
    from userfeed.plans.daily import archive_summary, run_daily
    from userfeed.plans.loading import users_table
    from userfeed.session import build_session
    from userfeed.sinks.storage import Warehouse
    from userfeed.sources.tables import read_table

    spark = build_session(args.master)
    wh = Warehouse(args.warehouse)
    run_date = args.date or dt.date.today()
    if args.job == "daily":
        out = run_daily(spark, wh, read_table(spark, args.tables, "payloads"),
                        read_table(spark, args.tables, "user_history"),
                        read_table(spark, args.tables, "summary_archive"), run_date)
    elif args.job == "backfill":
        out = backfill_history(spark, wh, read_table(spark, args.tables, "payloads"))
    else:
        users = users_table(spark, wh, read_table(spark, args.tables, "user_history"))
        out = archive_summary(spark, wh, users, read_table(spark, args.tables, "summary_archive"), run_date)
    out.show(50, truncate=False)


if __name__ == "__main__":
    main()
