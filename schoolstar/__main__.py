"""Run one job from the command line.

    python -m schoolstar JOB SOURCE_DIR [--warehouse DIR] [--out DIR] [--show N] [--master URL]

JOB is any job of :mod:`schoolstar.jobs` (for example ``warehouse_rebuild``
or ``vw_grade_trends``). The result is written as Parquet to a new folder
``--out`` when given, otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from schoolstar import jobs
from schoolstar.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation == "DataFrame"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m schoolstar", description="Run one schoolstar job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder of the raw tables, each as raw_*.parquet or raw_*.csv")
    parser.add_argument("--warehouse", help="warehouse location (read or rebuilt by the job)")
    parser.add_argument("--out", help="new folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"warehouse": args.warehouse} if args.warehouse and "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
