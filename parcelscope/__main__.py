"""Run a parcelscope job from the command line.

    python -m parcelscope backlog_summary --root hdfs:///lake --as-of 2026-11-30 \\
        --out hdfs:///reports/backlog_summary/2026-11-30

Without ``--out`` the first rows are printed.  Jobs that store checkpoints or
publications write under ``spark.checkpoint.dir`` unless ``--store`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from parcelscope.plans import (
    analytics,
    audit,
    backlog,
    curated,
    daily,
    dispatch,
    flow,
    history,
    incremental,
    journeys,
    offices,
    reports,
    series,
    versions,
)
from parcelscope.session import build_session

MODULES = (
    backlog, daily, curated, history, incremental, analytics, flow, journeys, offices, dispatch, audit, reports, series, versions
)


def jobs() -> dict:
    """Public functions taking (spark, root, ...) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="parcelscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--root", required=True, help="dataset root holding <table>.parquet")
    parser.add_argument("--as-of", help="run day yyyy-MM-dd (default: newest landing day)")
    parser.add_argument("--store", help="folder for checkpoints and publications")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in accepted:
        kwargs["as_of"] = args.as_of
    if args.store and "store" in accepted:
        kwargs["store"] = args.store
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
