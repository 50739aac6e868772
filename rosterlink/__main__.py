"""Run one job over a data folder: ``python -m rosterlink JOB DATA_FOLDER [--show N] [--out PATH]``.

Jobs are the functions of ``rosterlink.jobs`` that take a session and the
folder holding the tables. ``--out`` writes the job's result as Parquet to a new path;
``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from rosterlink.jobs import deliveries, exchange, linking, profiles, registry
from rosterlink.session import local_session

MODULES = (linking, registry, profiles, deliveries, exchange)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="rosterlink", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(args.cores)
    result = jobs[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
