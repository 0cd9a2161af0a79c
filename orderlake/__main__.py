"""Command line: run a named report or one daily increment.

    python -m orderlake report daily_revenue --data /data/orders
    python -m orderlake layers --data /data/orders --root /shared/orderlake/layers --as-of 2024-12-31
    python -m orderlake increment --source /data/source_orders.parquet --root /shared/orderlake --as-of 2024-12-31
"""

from __future__ import annotations

import argparse
import inspect
import json
import uuid

from orderlake.jobs import ingest, reports
from orderlake.plans.increment import PipelinePaths, run_increment
from orderlake.plans.layers import build_layers, gate
from orderlake.session import build_session
from orderlake.sources.source_file import read_orders_csv


def _named_reports() -> dict:
    out = {}
    for module in (reports, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "raw_orders":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a named report over a folder of tables and print it")
    rep.add_argument("name", choices=sorted(_named_reports()))
    rep.add_argument("--data", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--rows", type=int, default=50)
    lay = sub.add_parser("layers", help="rebuild silver and gold from raw_orders and run the quality gate")
    lay.add_argument("--data", required=True, help="folder holding raw_orders.parquet")
    lay.add_argument("--root", required=True, help="shared folder for the published tables")
    lay.add_argument("--as-of", required=True)
    lay.add_argument("--no-gate", action="store_true", help="report the quality gate without failing")
    inc = sub.add_parser("increment", help="publish, land, load, rebuild and gate one increment")
    inc.add_argument("--source", required=True, help="source orders: a headed CSV file, or Parquet with line_no and 11 text fields")
    inc.add_argument("--root", required=True, help="shared folder for the pipeline's state")
    inc.add_argument("--as-of", required=True)
    inc.add_argument("--slice-size", type=int, default=8)
    inc.add_argument("--max-slices", type=int, default=1)
    inc.add_argument("--no-gate", action="store_true", help="report the quality gate without failing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        _named_reports()[args.name](spark, args.data).show(args.rows, truncate=False)
    elif args.command == "layers":
        built = build_layers(spark, reports.raw_orders(spark, args.data), args.root, args.as_of, uuid.uuid4().hex[:12])
        built.row_counts().show(truncate=False)
        gate(built, fail=not args.no_gate).show(truncate=False)
    else:
        result = run_increment(
            spark,
            read_orders_csv(spark, args.source) if args.source.endswith(".csv") else spark.read.parquet(args.source),
            PipelinePaths(args.root),
            args.as_of,
            slice_size=args.slice_size,
            max_slices=args.max_slices,
            fail_on_gate=not args.no_gate,
        )
        print(json.dumps({
            "rows_sent": result.rows_sent,
            "next_offset": result.next_offset,
            "messages_landed": result.messages_landed,
            "files_loaded": result.files_loaded,
            "rows_loaded": result.rows_loaded,
            "rows_rejected": result.rows_rejected,
            "quality": [tuple(r) for r in result.quality.collect()],
        }))


if __name__ == "__main__":
    main()
