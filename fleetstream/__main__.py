"""Run one job over a folder of tables and store its result as Parquet.

    python -m fleetstream JOB TABLES_DIR OUT_DIR [--master local[8]] [--conf k=v ...]
    python -m fleetstream --list

JOB is a job name such as ``status_window_counts`` or ``snapshot_plus_changes``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetstream.plans import decoding, framing, movement, pipelines, state, status, streams
from fleetstream.session import build_session

_MODULES = (decoding, status, state, framing, movement, pipelines, streams)


def jobs() -> dict:
    """Every job function: public functions of the plan modules that take
    (spark, tables_dir, ...)."""
    out = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="fleetstream", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("out_dir", nargs="?")
    p.add_argument("--master")
    p.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    table = jobs()
    if a.list:
        print("\n".join(sorted(table)))
        return 0
    if not (a.job and a.tables_dir and a.out_dir) or a.job not in table:
        p.print_usage()
        return 2
    extra = dict(kv.split("=", 1) for kv in a.conf)
    spark = build_session(a.master, app_name=f"fleetstream-{a.job}", extra=extra)
    table[a.job](spark, a.tables_dir).write.mode("errorifexists").parquet(a.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
