"""Run a coview job from the command line.

    python -m coview also_viewed /data/tables --start 2024-04-01 --end 2024-04-30 \\
        --store /data/stores/also_viewed --out /data/out/also_viewed

or, on a cluster, ``spark-submit --py-files coview.zip -m coview ...`` style
launchers that run this module. The job's result is written as Parquet to
``--out`` when given (a new folder; existing output is never overwritten),
otherwise its row count is printed. Dropped lines and days without a file are
reported on standard error; ``--skip-missing`` lets a job go on without such days.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from coview.plans import (
    also_viewed,
    clicks,
    discovery,
    evaluation,
    hot_items,
    journeys,
    page_lists,
    publish,
    related_items,
    reports,
)
from coview.session import LOG, configure
from coview.streaming import clicks as stream_clicks
from coview.streaming import feeds as stream_feeds

MODULES = [
    clicks, also_viewed, related_items, hot_items, publish, reports, journeys, evaluation, page_lists, discovery,
    stream_clicks, stream_feeds,
]


def jobs() -> dict:
    """Public functions of a session and a tables folder whose other parameters have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = (inspect.Parameter.VAR_POSITIONAL, inspect.Parameter.VAR_KEYWORD)
            rest_default = all(p.default is not inspect.Parameter.empty or p.kind in optional for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_default:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="coview", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--store", dest="store_path")
    parser.add_argument("--out")
    parser.add_argument("--skip-missing", action="store_true", default=None)
    args = parser.parse_args(argv)

    fn = available[args.job]
    if not LOG.handlers:
        LOG.addHandler(logging.StreamHandler())
    LOG.setLevel(logging.INFO)
    accepted = inspect.signature(fn).parameters
    kwargs = {
        key: value
        for key, value in (("start", args.start), ("end", args.end), ("as_of", args.as_of),
                           ("store_path", args.store_path), ("skip_missing", args.skip_missing))
        if value is not None and key in accepted
    }
    spark = configure(SparkSession.builder.appName(f"coview-{args.job}").getOrCreate())
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
