"""Run one query, or one job from files to files, from the command line.

    python -m weathervane yearly_report /data/landing --show 20
    python -m weathervane station_yearly_trends /data/landing --output /data/out/trends
    python -m weathervane text-report /data/raw/*.csv /data/out/report --grain month
    python -m weathervane cluster-features /data/features.csv /data/out/regimes --on-error fail

``text-report`` writes the trend report of raw observation files as text;
``cluster-features`` writes the years of feature files with their regimes as
CSV.  Both refuse an existing output path, and skip rejected lines unless
``--on-error fail`` is given.

``QUERY`` is the name of a function in ``weathervane.plans`` taking
``(spark, data_dir)``.  ``--output`` writes the result as Parquet (the
write fails if the path exists); otherwise ``--show`` rows are printed.
The session comes from ``spark-submit`` or the defaults, with the settings
of :mod:`weathervane.session` applied.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from weathervane import session
from weathervane.plans import anomalies, estimates, loads, regimes, reports, stations
from weathervane.sources import files

PLAN_MODULES = (reports, stations, anomalies, regimes, estimates, loads)


def find_query(name: str):
    """The plan function called ``name``, taking ``(spark, data_dir)``."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"no query named {name!r}")


def text_report(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = files.read_observation_text(spark, args.input)
    reports.report_job(lines, args.output, args.grain, args.mode, on_error=args.on_error)


def cluster_features(spark: SparkSession, args: argparse.Namespace) -> None:
    regimes.cluster_feature_files(spark, args.input, args.output, args.on_error)


FILE_JOBS = {"text-report": text_report, "cluster-features": cluster_features}


def run_file_job(name: str, argv: list[str]) -> None:
    """One of :data:`FILE_JOBS`, from an input path to a new output path."""
    parser = argparse.ArgumentParser(prog=f"python -m weathervane {name}")
    parser.add_argument("input", help="file, folder or pattern to read")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--on-error", choices=("drop", "fail"), default="drop", help="what to do with rejected lines")
    if name == "text-report":
        parser.add_argument("--grain", choices=("year", "month", "season"), default="year")
        parser.add_argument("--mode", choices=("corrected", "compat"), default="corrected")
    args = parser.parse_args(argv)
    FILE_JOBS[name](session.configure(SparkSession.builder.appName(f"weathervane {name}")).getOrCreate(), args)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in FILE_JOBS:
        return run_file_job(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="python -m weathervane", description=__doc__.split("\n\n")[0])
    parser.add_argument("query")
    parser.add_argument("data_dir", help="folder holding obs_lines, stations, file_manifest, feature_lines")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    fn = find_query(args.query)
    builder = SparkSession.builder.appName(f"weathervane {args.query}")
    spark = session.configure(builder).getOrCreate()
    result = fn(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
