"""Command line: run one job over a folder of tables.

    python -m clickweave <job> <folder> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from clickweave.plans import anomaly, ingest, reports, spend

MODULES = (ingest, spend, reports, anomaly)


def find_job(name: str):
    """The job function of that name, or None."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    """Runs one job; see the module docstring."""
    parser = argparse.ArgumentParser(prog="clickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    from clickweave.session import build_session
    spark = build_session(args.master)
    df = job(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
