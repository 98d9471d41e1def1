"""Command line: run one job over a source folder and show or write its result.

    python -m martlens list
    python -m martlens run executive_kpis /data/marketplace --show 20
    python -m martlens run monthly_growth /data/marketplace --output /lake/out/monthly_growth --format csv

Writing never replaces an existing folder: ``--output`` must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from martlens.plans import jobs, pipeline, refresh, scoring, slices
from martlens.streaming import deliveries
from martlens.streaming import jobs as streams


def available_jobs() -> dict:
    """Every runnable job of the library by name: functions of ``(spark, source_dir)``."""
    found = {}
    for module in (jobs, pipeline, refresh, scoring, slices, streams, deliveries):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            signature = inspect.signature(func)
            params = list(signature.parameters.values())
            takes_source = [p.name for p in params[:2]] == ["spark", "source_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_source and rest_optional and signature.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = func
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the runnable jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, func in registry.items():
            print(f"{name:36s} {(func.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m martlens list'")
    spark = SparkSession.builder.appName(f"martlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
