"""Command line: ``spark-submit --py-files starflow.zip starflow/__main__.py <command> ...``
or ``python -m starflow <command> ...``.

Commands:

* ``full-refresh RAW ROOT`` rebuilds silver and gold under ROOT from the raw folder RAW;
* ``incremental RAW ROOT [--loads-per-commit N]`` applies every delivery of RAW not yet
  recorded in the gold tables under ROOT (N=0 merges the whole backlog in one commit);
* ``job NAME FOLDER OUT`` runs one job over a folder of tables and writes its result to OUT.
"""

from __future__ import annotations

import argparse

from starflow.jobs import gold, io, members, quality, reports
from starflow.plans.pipeline import SalesPipeline
from starflow.plans.specs import GOLD_TABLES
from starflow.session import build_session
from starflow.sources.files import read_parquet
from starflow.sources.schemas import RAW_SCHEMA


def _jobs() -> dict:
    found = {}
    for module in (io, members, reports, quality, gold):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starflow")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh")
    full.add_argument("raw")
    full.add_argument("root")
    inc = sub.add_parser("incremental")
    inc.add_argument("raw")
    inc.add_argument("root")
    inc.add_argument("--loads-per-commit", type=int, default=1)
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("folder")
    job.add_argument("out")
    for p in (full, inc):
        p.add_argument("--gold-namespace", default="gold")
        p.add_argument("--silver-namespace", default="silver")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        _jobs()[args.name](spark, args.folder).write.mode("overwrite").parquet(args.out)
        return
    pipeline = SalesPipeline(spark, args.root, args.gold_namespace, args.silver_namespace)
    pipeline.store.attach(GOLD_TABLES)
    raw = read_parquet(spark, args.raw, RAW_SCHEMA)
    if args.command == "full-refresh":
        pipeline.full_refresh(raw).show()
    else:
        pipeline.run_incremental(raw, loads_per_commit=args.loads_per_commit or None)
        pipeline.row_counts().show()


if __name__ == "__main__":
    main()
