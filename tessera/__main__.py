"""Run one job from the command line.

    python -m tessera <job> <data_dir> [--out FOLDER] [--show N] [--cores N]

``<job>`` is a job name such as ``view_right_edge`` or ``top_traffic_movers``
(``python -m tessera --list`` prints them).  With ``--out`` the result is
written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import areas, complaints, institutions, ledger, pages, studies, topics, traffic, triangles
from tessera.session import local_session
from tessera.streaming import traffic as stream_traffic
from tessera.streaming import triangles as stream_triangles

MODULES = [traffic, triangles, ledger, complaints, topics, areas, studies, institutions, pages, stream_traffic,
           stream_triangles]


def jobs() -> dict[str, object]:
    """Public functions taking (spark, data_dir, ...) from the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = local_session(cores=args.cores)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
