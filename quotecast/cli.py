"""Run one job from the command line.

    python -m quotecast.cli JOB TABLE_ROOT [--master local[8]] [--show 20] [--out PATH]

JOB is the name of a job function in ``quotecast.plans`` or
``quotecast.streaming.jobs`` (for example ``forecast_last_session``).  The
result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from quotecast.plans import cycle, forecasting, history, ingest, predictions, sales
from quotecast.session import build_session
from quotecast.streaming import jobs as streams

_MODULES = [forecasting, history, ingest, predictions, sales, cycle, streams]


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("table_root")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"quotecast-{args.job}")
    result = find_job(args.job)(spark, args.table_root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
