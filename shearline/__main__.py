"""Command line: run one job over a folder of sheet tables.

    python -m shearline <job> <tables_dir> [--as-of YYYY-MM-DD] [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet
(an existing folder is an error, so nothing is ever overwritten).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shearline import jobs
from shearline.session import configure


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and len(params) == 2:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shearline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"shearline-{args.job}").getOrCreate())
    if args.as_of:
        spark.conf.set(jobs.AS_OF_CONF, args.as_of)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
