"""Run one job over a folder of tables from the command line.

    python -m curbside list
    python -m curbside <job> <folder> [--out PATH] [--show N] [--<parameter> VALUE ...]

With ``--out`` the result is written as Parquet (replacing earlier output);
otherwise the first rows are printed. Jobs are the functions of
``curbside.plans`` that take a session and a folder of tables or raw files. Their other
parameters can be given by name, such as ``--start 2020-02-01 --n 20``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing

from curbside.plans import dashboard, graph, occupancy, quality, raw_files, refresh, rules, similarity, training

MODULES = [dashboard, quality, rules, training, similarity, graph, occupancy, refresh, raw_files]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] in (["spark", "tables_dir"], ["spark", "raw_dir"])
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def job_parameters(job) -> argparse.ArgumentParser:
    """A parser for the parameters of a job that are plain values, each typed like its annotation."""
    parser = argparse.ArgumentParser(prog="python -m curbside <job> <folder>", description=job.__doc__, allow_abbrev=False)
    hints = typing.get_type_hints(job)
    for p in list(inspect.signature(job).parameters.values())[2:]:
        kinds = [t for t in (int, float, str) if t in (hints.get(p.name), *typing.get_args(hints.get(p.name)))]
        if kinds:
            parser.add_argument(f"--{p.name}", type=kinds[0], default=argparse.SUPPRESS, help=f"default: {p.default}")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m curbside", description=__doc__.split("\n")[0], allow_abbrev=False)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of the tables or raw files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args, rest = parser.parse_known_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("give a job from 'list' and a tables folder")
    options = vars(job_parameters(available[args.job]).parse_args(rest))
    from curbside.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
