"""Command line: run a catalogue job or a warehouse refresh.

    python -m reelhouse list
    python -m reelhouse run JOB LANDED_DIR [--out PATH] [--show N]
    python -m reelhouse refresh LANDED_DIR WAREHOUSE_DIR

``LANDED_DIR`` holds the landed ``<feed>_raw`` tables. ``run`` writes the
job's result as Parquet to ``--out`` when given, otherwise shows its first
rows. ``refresh`` ingests new files, rebuilds silver and gold under
``WAREHOUSE_DIR`` and prints the row count of every table it published.
"""

from __future__ import annotations

import argparse
import datetime as dt

from reelhouse import jobs
from reelhouse.plans.refresh import warehouse_refresh
from reelhouse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("landed_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh", help="ingest and rebuild the warehouse")
    refresh.add_argument("landed_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, help="date whose year is the last of the year dimension; today if omitted")
    refresh.add_argument("--text-dir", help="folder with raw tab-separated files in one subfolder per feed")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs.catalogue().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "run":
        df = jobs.catalogue()[args.job](spark, args.landed_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        warehouse_refresh(spark, args.landed_dir, args.warehouse_dir, as_of=args.as_of, text_dir=args.text_dir).show(100, truncate=False)


if __name__ == "__main__":
    main()
