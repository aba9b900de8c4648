"""Run one job from the command line.

    python -m tributary JOB DATA_DIR [--out PATH | --show N] [--master URL]
                        [--checkpoint-dir DIR]

JOB is a job name (for example ``revenue_per_day`` or ``page_rank_top_titles``);
DATA_DIR holds one Parquet file per table. With ``--out`` the result is
written as Parquet to a new folder; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from .plans import graphs, health, lines, models, posts, shop, streams
from .session import build_session

PLAN_MODULES = (shop, graphs, health, lines, posts, streams, models)


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                and fn.__annotations__.get("return") in ("DataFrame", "pyspark.sql.DataFrame")):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and state")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"tributary-{args.job}", extra=extra)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
