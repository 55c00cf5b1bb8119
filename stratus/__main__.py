"""Run one job over a folder of tables and write its result.

    python -m stratus list
    python -m stratus run daily_temperature /data/weather /out/daily_temperature
    python -m stratus run wettest_days_top_k /data/weather /out/top --param k=5
    spark-submit --py-files stratus.zip stratus/__main__.py run ...

Jobs are the public functions of ``stratus.plans`` whose first two parameters are
``spark`` and ``folder``. Results are written as Parquet (or ``--format json``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from stratus.session import build_session


def available_jobs() -> dict:
    import stratus.plans as plans

    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name == "catalog":
            continue
        module = importlib.import_module(f"stratus.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name == "feed_stream" or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                jobs[name] = fn
    return jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the input tables")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m stratus list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"stratus-{args.job}")
    result = jobs[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
