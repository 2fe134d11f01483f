"""Run one report from the command line.

    python -m velostat REPORT DATA_DIR [--out PATH] [--show N]

``DATA_DIR`` holds the delivered tables (``bikes``, ``bikeshops``, ``orderlines`` and
``order_export`` as Parquet). With ``--out`` the report is written there as Parquet; otherwise
its first rows are printed. ``python -m velostat --list`` names the reports.
"""

from __future__ import annotations

import argparse
import sys

from velostat.plans import REPORTS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velostat", description="Run a sales report on Spark.")
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("data_dir", nargs="?", help="folder with the delivered tables")
    parser.add_argument("--out", help="write the report as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        for name, fn in sorted(REPORTS.items()):
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {first}")
        return 0
    if args.report not in REPORTS or not args.data_dir:
        parser.error("give a known report and a data folder (see --list)")
    from velostat.session import local_session

    spark = local_session()
    df = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
