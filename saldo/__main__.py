"""Command line: reports from bank exports, or one job over a folder of tables.

    python -m saldo reports_from_files EXPORTS OUT --rules FILE [--overrides FILE] [--top N]
    python -m saldo JOB DATA_DIR [--out PATH]

Both take ``--format parquet|csv``.  The first reads every CSV export below
EXPORTS and writes the monthly summary, category breakdown, top expenses and
recurring payments below OUT, one folder each.

JOB is the name of a job function in ``saldo.plans`` (for example
``write_reports``, ``build_ledger`` or ``monthly_cashflow``).  Without
``--out`` the result's row count is printed; with it the result is written.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import saldo.plans
from saldo.plans import exports
from saldo.session import drop_intermediates


def job_functions() -> dict:
    """Every public job ``(spark, data_dir) -> DataFrame`` of the plan modules."""
    jobs = {}
    for mod in pkgutil.iter_modules(saldo.plans.__path__):
        module = importlib.import_module(f"saldo.plans.{mod.name}")
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    jobs[name] = fn
    return jobs


def _write(result, path: str, file_format: str) -> None:
    writer = result.write.mode("error")
    if file_format == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)


def main(argv: list[str] | None = None) -> None:
    jobs = job_functions()
    parser = argparse.ArgumentParser(prog="saldo", description="Reports and tables from bank statements.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    files = commands.add_parser("reports_from_files", help="four reports from a folder of bank exports")
    files.add_argument("exports", help="folder of CSV exports")
    files.add_argument("out", help="folder for the reports")
    files.add_argument("--rules", required=True, help="JSON file: category to list of keywords")
    files.add_argument("--overrides", default="", help="CSV file with the columns substring and category")
    files.add_argument("--top", type=int, default=10, help="number of top expenses")
    for name in sorted(jobs):
        job = commands.add_parser(name, help=(jobs[name].__doc__ or "").strip().split("\n")[0].replace("%", "%%"))
        job.add_argument("data_dir")
        job.add_argument("--out", help="write the result here instead of printing its row count")
    for command in commands.choices.values():
        command.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"saldo-{args.job}").getOrCreate()
    if args.job == "reports_from_files":
        context = spark.sparkContext
        if not (context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
            context.setCheckpointDir(f"{args.out}/_work")
        tables = exports.file_reports(spark, args.exports, args.rules, args.overrides, args.top)
        for name, table in tables.items():
            _write(table, f"{args.out}/{name}", args.format)
            print(f"{args.out}/{name}")
        drop_intermediates(spark)
        return
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        _write(result, args.out, args.format)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
