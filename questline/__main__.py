"""Command line: list the jobs, run one over a raw folder, or run the full stored build.

    python -m questline list
    python -m questline run studio_kpis_mart /data/raw --out /data/reports/studio_kpis
    python -m questline build /data/raw --root /data/warehouse
"""

from __future__ import annotations

import argparse
import sys

from questline import jobs
from questline.plans import build
from questline.session import CLUSTER_CONF, build_session


def _job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == "questline.jobs")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="questline")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's own when omitted")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster starting settings")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("name", choices=_job_names())
    run.add_argument("raw_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    full = sub.add_parser("build", help="store every table, history and the quality report")
    full.add_argument("raw_dir")
    full.add_argument("--root", help="folder for the stored tables (default: under spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    extra = dict(CLUSTER_CONF) if args.cluster else {}
    spark = build_session(master=args.master, extra=extra,
                          shuffle_partitions=int(extra.get("spark.sql.shuffle.partitions", 8)))
    if args.command == "run":
        df = getattr(jobs, args.name)(spark, args.raw_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        build.full_build(spark, args.raw_dir, root=args.root).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
