"""Command line: write one report per delivered workbook.

    spark-submit -m platescope <workbook folder> <output folder> [--profile corrected|basic]
        [--sheet Sheet] [--factor 0.89] [--control Negative]

or, with PySpark installed locally, ``python -m platescope ...``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from platescope.config import BASIC, CORRECTED
from platescope.plans.workbook_jobs import reports_from_workbooks


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platescope", description="Write one plate report per .xlsx export.")
    parser.add_argument("workbooks", help="folder of delivered .xlsx files (searched recursively)")
    parser.add_argument("out", help="output folder for reports, the file index and read errors")
    parser.add_argument("--profile", choices=["corrected", "basic"], default="corrected")
    parser.add_argument("--sheet", default="Sheet", help="name of the data sheet")
    parser.add_argument("--factor", type=float, default=CORRECTED.is_factor, help="conversion factor to %%IS")
    parser.add_argument("--control", default=CORRECTED.control, help="sample name of the negative control")
    args = parser.parse_args(argv)
    profile = CORRECTED if args.profile == "corrected" else BASIC
    params = profile.with_(sheet=args.sheet, is_factor=args.factor, control=args.control)
    spark = SparkSession.builder.appName("platescope-reports").getOrCreate()
    lines = reports_from_workbooks(spark, args.workbooks, args.out, args.profile, params=params)
    print(f"wrote {lines.select('export_id').distinct().count()} reports to {args.out}/reports")


if __name__ == "__main__":
    main()
