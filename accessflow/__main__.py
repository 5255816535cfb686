"""Run a batch job from the command line and write its result as Parquet.

    python -m accessflow JOB TABLES_DIR OUTPUT_DIR

JOB is a function name in ``accessflow.plans.jobs`` (for example
``client_bursts``) or ``accessflow.plans.streams`` (for example
``client_bursts_stream``); the result replaces OUTPUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from accessflow.plans import jobs, streams


def _is_job(fn) -> bool:
    if not callable(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "base_dir"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
    )


def job_names() -> list[str]:
    names = []
    for module in (jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="accessflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"accessflow-{args.job}").getOrCreate()
    module = jobs if hasattr(jobs, args.job) else streams
    getattr(module, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
