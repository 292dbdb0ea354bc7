"""Run one job from the command line.

    python -m ticklake ticklake.plans.history.vwap_candles_report /data/tables \\
        --out /data/out/candles --param window_seconds=60

The job is named by its dotted path; ``--param`` passes keyword parameters
(numbers are converted); ``--out`` writes the result as Parquet, otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ticklake", description="Run one ticklake job.")
    parser.add_argument("job", help="dotted path of a job, e.g. ticklake.plans.history.vwap_bars_job")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(module_name), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"ticklake {func_name}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
