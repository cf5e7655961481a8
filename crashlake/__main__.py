"""Command line: run a job over a folder of input tables, or rebuild every layer.

    python -m crashlake list
    python -m crashlake run state_rate_per_100k --tables /data/tables [--out /lake/result]
    python -m crashlake bronze --exports /landing/exports --target /lake/bronze [--incremental]
    python -m crashlake refresh --exports /landing/exports --population /data/einwohner_land.parquet \\
        --target /lake
"""

from __future__ import annotations

import argparse
import inspect

from crashlake import jobs
from crashlake.session import build_session


def available_jobs() -> dict:
    """Public job functions of ``crashlake.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and name not in (
                "read_input", "output_folder", "bronze", "population", "export_lines", "silver", "bridge",
                "ds_unfaelle", "ds_verkehrsmittel", "ds_bundesland"):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlake")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for stored tables")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job and show or store its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", default=None, help="store the result as Parquet here")
    run.add_argument("--show", type=int, default=50, help="rows to print when not storing")
    bronze = sub.add_parser("bronze", help="load an export folder into the bronze table")
    bronze.add_argument("--exports", required=True)
    bronze.add_argument("--target", required=True)
    bronze.add_argument("--incremental", action="store_true",
                        help="load only files not loaded before (stream checkpoint next to the table)")
    refresh = sub.add_parser("refresh", help="rebuild all layers from an export folder")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--population", required=True, help="Parquet table (bundesland, einwohner)")
    refresh.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            doc = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name:32s} {doc}")
        return 0
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, conf=conf)
    if args.command == "run":
        df = available_jobs()[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "bronze":
        if args.incremental:
            from crashlake.streaming.ingest import start_incremental_bronze
            start_incremental_bronze(spark, args.exports, args.target,
                                     f"{args.target.rstrip('/')}_checkpoint").awaitTermination()
        else:
            from crashlake.plans.ingest import load_bronze
            load_bronze(spark, args.exports, args.target)
        return 0
    from crashlake.plans.refresh import full_refresh
    full_refresh(spark, args.exports, spark.read.parquet(args.population), args.target).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
