"""Command line: run one job, or the layered refresh.

    python -m layerkit list
    python -m layerkit run top_ports_by_month /data/landing --out /data/reports/top_ports
    python -m layerkit run gold_arrivals_build /data/landing --show 20
    python -m layerkit refresh /data/landing --root hdfs:///warehouse/arrivals

``run`` writes the job's rows as Parquet to ``--out`` (replacing it) or
prints the first ``--show`` rows.  ``refresh`` exits with status 1 when a
layer fails its quality gate.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from layerkit.plans import arrival_reports, bronze, demand, gold, incremental, models, patterns, ports, refresh, silver, weather

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch job of the library by name."""
    modules = (bronze, silver, gold, refresh, incremental, arrival_reports, demand, patterns, ports, weather, models)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="layerkit", description="Layered arrivals analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job on a landing folder")
    run.add_argument("job")
    run.add_argument("landing")
    run.add_argument("--out", help="write the rows as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    again = commands.add_parser("refresh", help="rebuild bronze, silver and gold")
    again.add_argument("landing")
    again.add_argument("--root")
    again.add_argument("--format", default="parquet")
    again.add_argument("--start-layer", default="bronze", choices=refresh.LAYERS)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(jobs()))
        return 0
    if args.command == "refresh":
        options = ["--format", args.format, "--start-layer", args.start_layer]
        return refresh.main([args.landing, *(["--root", args.root] if args.root else []), *options])
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'layerkit list'")
    spark = SparkSession.builder.appName(f"layerkit-{args.job}").getOrCreate()
    result = table[args.job](spark, args.landing)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
