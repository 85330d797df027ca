"""Command line: run one ready-made job over a folder of tables.

    python -m reelflow list
    python -m reelflow <job> <folder> [--set NAME=VALUE ...] [--out PATH] [--show N] [--work DIR]

``--set`` gives a parameter of the job, such as ``--set term=harbor``;
``--out`` writes the result as Parquet, ``--show`` prints the first rows,
``--work`` names the shared folder for checkpoints and written tables when
the session has none.  Started by ``spark-submit``, the job runs on the
cluster that it names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from reelflow.plans import analytics, community, feed, modeling, preparation, publishing, serving
from reelflow.session import RECOMMENDED_CONF, local_session

_MODULES = (preparation, feed, analytics, publishing, serving, modeling, community)


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def parameters(job, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as arguments of the job, numbers where its defaults are numbers."""
    known = inspect.signature(job).parameters
    values = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} has no parameter {name}; it takes {list(known)[2:]}")
        default = known[name].default
        values[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return values


def submitted_session(extra: dict | None) -> SparkSession | None:
    """A session on the master that ``spark-submit`` names; None if there is none."""
    if SparkConf().get("spark.master") is None:
        return None
    return SparkSession.builder.config(map={**RECOMMENDED_CONF, **(extra or {})}).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelflow")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--work")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder; try 'list' ({len(registry)} jobs)")
    extra = {"spark.checkpoint.dir": args.work} if args.work else None
    spark = SparkSession.getActiveSession() or submitted_session(extra) or local_session(extra=extra)
    result = registry[args.job](spark, args.folder, **parameters(registry[args.job], args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
