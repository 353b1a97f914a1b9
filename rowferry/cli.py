"""Describe, pull from and push to a folder of Parquet tables or a JDBC database, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from contextlib import suppress
from decimal import Decimal
from functools import reduce
from pathlib import Path

from rowferry.errors import DatabaseError, RequestError, VerificationError
from rowferry.jdbc.connection import JdbcSource
from rowferry.jdbc.describe import describe_database
from rowferry.jdbc.reader import pull_table
from rowferry.jdbc.writer import push_lines
from rowferry.operators.pull import Pull, pull
from rowferry.operators.push import Push
from rowferry.plans.registry import JOBS
from rowferry.session import build_session
from rowferry.sources.database import Database
from rowferry.sources.ndjson import read_lines
from rowferry.sources.outputs import OutputFolder
from rowferry.workflows.transfer import push_files, write_description


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        print(arguments.command(arguments))
    except (RequestError, DatabaseError, VerificationError) as error:
        print(f"rowferry: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument("database", help="a folder of Parquet tables, or a JDBC URL")
    db_parser.add_argument("--schema", help="the database schema, or a subfolder")
    db_parser.add_argument(
        "--after",
        nargs="+",
        default=(),
        help="the output folders of earlier pushes, oldest first",
    )
    db_parser.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as user and password",
    )

    describe_parser = subparsers.add_parser(
        "describe", parents=[db_parser], help="write tables.json and relations.json"
    )
    describe_parser.add_argument("--output", required=True)
    describe_parser.set_defaults(command=_describe)

    pull_parser = subparsers.add_parser(
        "pull", parents=[db_parser], help="write rows of a table as NDJSON"
    )
    pull_parser.add_argument("table")
    pull_parser.add_argument("--output", required=True)
    pull_parser.add_argument("--columns", nargs="+")
    pull_parser.add_argument(
        "--values",
        type=_json_object,
        default={},
        help="a JSON object of what columns must equal",
    )
    pull_parser.add_argument("--where", help="a SQL condition")
    pull_parser.add_argument(
        "--limit", type=int, default=0, help="the most rows; 0 or less means all"
    )
    pull_parser.add_argument(
        "--order-by",
        nargs="+",
        default=(),
        help="the columns that say which rows a limit keeps",
    )
    pull_parser.set_defaults(command=_pull)

    push_parser = subparsers.add_parser(
        "push",
        parents=[db_parser],
        help="apply NDJSON files to a table, all or nothing",
    )
    push_parser.add_argument("table")
    push_parser.add_argument(
        "files", help="an NDJSON file, or a folder of them that is read in name order"
    )
    push_parser.add_argument(
        "--mode", required=True, help="insert, update, delete, truncate or upsert"
    )
    push_parser.add_argument(
        "--keys", nargs="+", help="the columns to match on instead of the primary key"
    )
    push_parser.add_argument(
        "--partial-keys",
        action="store_true",
        help="let a line leave out some of the match columns",
    )
    push_parser.add_argument(
        "--disable-constraints", action="store_true", help="suspend foreign keys"
    )
    push_parser.add_argument(
        "--cascade",
        action="store_true",
        help="let a truncate empty the tables that refer to this one",
    )
    push_parser.add_argument(
        "--output",
        help="where changed Parquet tables go; a JDBC database is changed in place",
    )
    push_parser.set_defaults(command=_push)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job and write its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("folder", help="the folder of Parquet tables")
    run_parser.add_argument(
        "--output",
        required=True,
        help="give the same folder again to finish a stopped run",
    )
    run_parser.set_defaults(command=_run)
    return parser


def _json_object(text: str) -> dict[str, object]:
    with suppress(ValueError):
        if isinstance(values := json.loads(text, parse_float=Decimal), dict):
            return values
    raise argparse.ArgumentTypeError("not a JSON object")


def _build_jdbc_source(arguments: argparse.Namespace) -> JdbcSource | None:
    if not arguments.database.startswith("jdbc:"):
        return None
    properties = (
        json.loads(arguments.properties.read_text("utf-8"))
        if arguments.properties
        else {}
    )
    return JdbcSource(build_session(), arguments.database, arguments.schema, properties)


def _load_folder_database(arguments: argparse.Namespace) -> Database:
    base_db = Database.in_folder(
        build_session(), arguments.database, schema=arguments.schema
    )
    return reduce(Database.with_folder, arguments.after, base_db)


def _reserve_output_folder(arguments: argparse.Namespace) -> OutputFolder:
    """Reserve and return the output folder so that a different command cannot accidentally reuse its results."""
    output_folder = OutputFolder(build_session(), arguments.output)
    output_folder.reserve(
        repr(
            sorted((vars(arguments) | {"command": arguments.command.__name__}).items())
        )
    )
    return output_folder


def _describe(arguments: argparse.Namespace) -> str:
    source = _build_jdbc_source(arguments)
    output_folder = _reserve_output_folder(arguments)
    write_description(
        (
            describe_database(source)
            if source
            else _load_folder_database(arguments).catalog
        ),
        output_folder,
    )
    return output_folder.root


def _pull(arguments: argparse.Namespace) -> str:
    request = Pull(
        arguments.columns,
        arguments.values,
        arguments.where,
        arguments.limit,
        arguments.order_by,
    )
    if source := _build_jdbc_source(arguments):
        df = pull_table(source, arguments.table, request)
    else:
        df = pull(_load_folder_database(arguments), arguments.table, request)
    return _reserve_output_folder(arguments).lines(arguments.table, df)


def _push(arguments: argparse.Namespace) -> str:
    request = Push(
        arguments.mode,
        arguments.keys,
        arguments.partial_keys,
        arguments.disable_constraints,
        arguments.cascade,
    )
    if source := _build_jdbc_source(arguments):
        lines_df = read_lines(source.spark, arguments.files, across_files=True)
        return f"{push_lines(source, arguments.table, lines_df, request)} rows affected"
    if not arguments.output:
        raise RequestError("Parquet tables are never changed in place; give --output")
    output_folder = OutputFolder(build_session(), arguments.output)
    written_tables = push_files(
        _load_folder_database(arguments),
        arguments.table,
        arguments.files,
        request,
        output_folder,
    )
    return "\n".join(map(output_folder.path, written_tables))


def _list_jobs(arguments: argparse.Namespace) -> str:
    return "\n".join(
        f"{name:28}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )


def _run(arguments: argparse.Namespace) -> str:
    """Run a registered job and write its result. Jobs that accept ``output`` reserve the folder themselves."""
    job = JOBS[arguments.job]
    output_folder = OutputFolder(build_session(), arguments.output)
    job_kwargs = (
        {"output": output_folder.root}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    if not job_kwargs:
        output_folder.reserve(repr((arguments.job, arguments.folder)))
    output_folder.table(
        "result", job(output_folder.spark, arguments.folder, **job_kwargs)
    )
    return output_folder.path("result")
