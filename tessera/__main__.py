"""Run one job from the command line.

    python -m tessera JOB FOLDER [--out PATH] [--master local[8]] [--show N]

FOLDER holds the input parquet tables.  The job's result is written to
``--out`` as parquet (replacing it) or, without ``--out``, shown.  Without
``--master`` the launcher (e.g. spark-submit) chooses where to run.
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import building_blocks, io_jobs, models, purchases, ratings, series


def jobs() -> dict:
    found = {}
    for module in (ratings, purchases, series, models, io_jobs, building_blocks):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "folder") and returns == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tessera", description="Run one tessera job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from tessera.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
