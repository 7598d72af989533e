"""Run one job from the command line and write its result as Parquet.

    python -m loamlens district_stats /data/soil --out /data/out/district_stats
    python -m loamlens district_stats /data/soil --curated /data/test-store
    python -m loamlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loamlens.operators.store import TestStore
from loamlens.plans import dashboard, followup, geo, io, listing, maintenance, planning, profiles, regional, streams

MODULES = (regional, profiles, planning, maintenance, followup, geo, io, dashboard, listing, streams)


def jobs() -> dict:
    """Every public job ``name(spark, location, ...)`` of the plans modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "location"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loamlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--curated", help="folder of a curated test store to read instead of the raw soil tests")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings of loamlens.session")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.location:
        parser.error("unknown job or missing location")
    if args.curated and "curated" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} does not read curated tests")
    from pyspark.sql import SparkSession

    from loamlens.session import CLUSTER_CONF, RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"loamlens-{args.job}")
    for key, value in (CLUSTER_CONF if args.cluster else RECOMMENDED_CONF).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    options = {"curated": TestStore(spark, args.curated).curated()} if args.curated else {}
    result = available[args.job](spark, args.location, **options)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
