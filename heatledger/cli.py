"""The command line: report a folder of files, or run a named query."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from heatledger.jobs.reporting import (
    EXIT_BAD_INPUT,
    EXIT_NOT_STORED,
    EXIT_OK,
    FileReports,
    report_folder,
)
from heatledger.plans.catalog import named_queries
from heatledger.session import build_session
from heatledger.sources.store import Store
from heatledger.sources.table_set import TableSet


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = argparse.ArgumentParser(prog="heatledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="validate JSON files and write a report for each"
    )
    report.add_argument("input", help="a JSON file, or a folder of them")
    report.add_argument(
        "--output", required=True, help="the folder for reports and rejections"
    )
    report.add_argument(
        "--store", help="load the valid files into the store in this folder first"
    )
    report.set_defaults(run=_run_report)

    query = subparsers.add_parser(
        "query", help="run a named query on a store or Parquet tables"
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "options", nargs="*", metavar="key=value", help="the query's parameters"
    )
    query.add_argument("--save", help="write the rows to this new Parquet folder")
    query.set_defaults(run=_run_query)

    unused = subparsers.add_parser(
        "unused", help="list the superseded folders of a store or output"
    )
    unused.add_argument("folder")
    unused.set_defaults(run=_report_unused)

    subparsers.add_parser("list", help="describe the named queries").set_defaults(
        run=_list_queries
    )
    args = parser.parse_args(argv)
    return args.run(args)


def _run_report(chosen: argparse.Namespace) -> int:
    """Write reports and return the highest per-file exit code (2: bad input, 3: write failure)."""
    spark = build_session()
    try:
        store = Store(spark, chosen.store) if chosen.store else None
        result = report_folder(spark, chosen.input, chosen.output, store)
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT
    except (OSError, Py4JJavaError, PythonException) as error:
        print(f"the results could not be written: {error}", file=sys.stderr)
        return EXIT_NOT_STORED
    print(f"reports: {result.folder}")
    outcome_counts = sorted(
        result.outcomes().groupBy("exit_code", "outcome").count().collect()
    )
    for _, outcome, file_count in outcome_counts:
        print(f"{outcome}: {file_count}")
    exit_code = max((row.exit_code for row in outcome_counts), default=EXIT_OK)
    if exit_code != EXIT_OK:
        result.rejected.orderBy("batch_id").show(truncate=120)
    return exit_code


def _run_query(chosen: argparse.Namespace) -> int:
    query = named_queries()[chosen.name]
    defaults = _get_default_params(query)
    options = {}
    for key, _, raw_value in (option.partition("=") for option in chosen.options):
        if key not in defaults:
            print(f"{chosen.name} has no parameter {key!r}", file=sys.stderr)
            return EXIT_BAD_INPUT
        options[key] = (
            raw_value if defaults[key] is None else type(defaults[key])(raw_value)
        )
    result_df = query(build_session(), chosen.data_dir, **options)
    if chosen.save:
        result_df.write.parquet(chosen.save)
    else:
        result_df.show()
    return EXIT_OK


def _report_unused(chosen: argparse.Namespace) -> int:
    tables = TableSet(build_session(), chosen.folder)
    for folder in tables.unused_folders() + FileReports(tables).superseded_folders():
        print(folder)
    return EXIT_OK


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in named_queries().items():
        options = " ".join(
            f"[{key}={value or ''}]"
            for key, value in _get_default_params(query).items()
        )
        print(f"{name} {options}\n    {inspect.getdoc(query)}")
    return EXIT_OK


def _get_default_params(query: Callable) -> dict[str, object]:
    params = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }
