"""Command line for scheduled runs.

    python -m ordermart refresh --data DIR [--database DB]
    python -m ordermart refresh-folder --landing DIR [--database DB]
    python -m ordermart publish --data DIR [--database DB]

``refresh`` reads the landing records of a data folder, ``refresh-folder`` a
folder of dated CSV snapshots.  Both publish bronze, silver and the marts, write
the check report and exit with status 1 when a check failed (after the report
is written) and 2 when the load or build failed (nothing new is published).
Spark settings come from spark-submit or the environment as usual.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from ordermart import jobs
from ordermart.operators.checks import ChecksFailed
from ordermart.session import DEFAULT_DATABASE


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, arg in (("refresh", "--data"), ("refresh-folder", "--landing"), ("publish", "--data")):
        p = sub.add_parser(name)
        p.add_argument(arg, required=True)
        p.add_argument("--database", default=DEFAULT_DATABASE)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordermart-{args.command}").getOrCreate()
    try:
        if args.command == "refresh":
            report = jobs.daily_refresh(spark, args.data, args.database, on_failure="raise")
        elif args.command == "refresh-folder":
            report = jobs.refresh_landing_folder(spark, args.landing, args.database, on_failure="raise")
        else:
            report = jobs.publish_marts(spark, args.data, args.database)
        report.show(truncate=False)
        return 0
    except ChecksFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    except Exception as error:
        print(f"run failed, previous tables kept: {error}", file=sys.stderr)
        return 2


if __name__ == "__main__":
    sys.exit(main())
