"""Load, test and analyse archives of games in algebraic notation."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plymill.catalogue import all_queries
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.models.definitions import PUBLISHED_MODELS
from plymill.models.publish import ensure_seed, load_seed, publish_models
from plymill.plans.append import append_batch
from plymill.plans.archive_import import import_csv_folder
from plymill.plans.database_load import load_database
from plymill.plans.fixes import merge_fixes
from plymill.plans.load import load_csv_folder
from plymill.plans.refresh import check_published_models, refresh
from plymill.plans.release import publish_tested
from plymill.plans.repair import repair_moves
from plymill.quality.report import QualityError, Report
from plymill.quality.suite import PASS, select_checks
from plymill.session import build_session
from plymill.sources.database import Database
from plymill.sources.files import Folder
from plymill.sources.tables import read_raw_games, read_table, table_folder
from plymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "PLYMILL_DATABASE_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, 1 if a data test of severity ``error`` fails, or 2 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plymill").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except QualityError as exc:
        log.error("%s", exc)
        return 1
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return 2
    return 0


def _import(arguments: Namespace) -> None:
    """Build the raw_games table from a folder of CSV files. The output folder can be passed as --data."""
    import_csv_folder(
        Folder(_get_spark_session(), arguments.input),
        Warehouse.open(_get_spark_session(), arguments.output),
    )


def _load(arguments: Namespace) -> None:
    """Replace the warehouse's games and moves with those in a folder of CSV files."""
    load_csv_folder(
        Folder(_get_spark_session(), arguments.input),
        _open_warehouse(arguments),
        _build_load_rules(arguments),
    )


def _refresh(arguments: Namespace) -> None:
    """Rebuild tables, models and test report from the raw_games table and, if present, piece_costs."""
    has_costs = table_folder(
        _get_spark_session(), arguments.data, "piece_costs"
    ).exists()
    costs = (
        read_table(_get_spark_session(), arguments.data, "piece_costs")
        if has_costs
        else None
    )
    _, report = refresh(
        read_raw_games(_get_spark_session(), arguments.data),
        costs,
        _open_warehouse(arguments),
        _build_load_rules(arguments),
    )
    _handle_test_report(report)


def _append(arguments: Namespace) -> None:
    """Append the raw_games table to the warehouse as one batch, continuing the existing id sequences."""
    raw_df = read_raw_games(_get_spark_session(), arguments.data)
    append_batch(
        raw_df,
        _open_warehouse(arguments),
        _build_load_rules(arguments),
        arguments.batch_id,
    )


def _merge_fixes(arguments: Namespace) -> None:
    """Merge the game_fixes table into the warehouse."""
    merge_fixes(
        read_table(_get_spark_session(), arguments.data, "game_fixes"),
        _open_warehouse(arguments),
    )


def _repair(arguments: Namespace) -> None:
    """Deduplicate the warehouse's moves to one row per ply and recompute their codes from the tokens."""
    repair_moves(_open_loaded_warehouse(arguments))


def _models(arguments: Namespace) -> None:
    """Publish the piece values and the five models over the warehouse's tables."""
    warehouse = _open_loaded_warehouse(arguments)
    if arguments.seed:
        load_seed(warehouse, Folder(_get_spark_session(), arguments.seed))
    else:
        ensure_seed(warehouse)
    publish_models(warehouse, as_tables=arguments.as_table)


def _test(arguments: Namespace) -> None:
    """Run the data tests on the warehouse's models, and store the report."""
    warehouse = _open_loaded_warehouse(arguments)
    publish_models(warehouse, keep_existing=True)
    checks = select_checks(arguments.model, arguments.tag)
    _handle_test_report(
        check_published_models(warehouse, checks, with_offenders=arguments.failures)
    )


def _publish(arguments: Namespace) -> None:
    """Publish the warehouse's games that pass the tests, quarantine the others, and print the release's folder."""
    warehouse = _open_loaded_warehouse(arguments)
    print(
        publish_tested(
            warehouse.games.read(), warehouse.moves.read(), warehouse
        ).folder.uri()
    )


def _load_database(arguments: Namespace) -> None:
    """Replace the games and moves of a relational database with those built from the raw_games table."""
    credentials = {"user": arguments.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        _get_spark_session(),
        arguments.url,
        {name: value for name, value in credentials.items() if value},
    )
    load_database(
        read_raw_games(_get_spark_session(), arguments.data),
        database,
        _open_warehouse(arguments),
        _build_load_rules(arguments),
    )


def _superseded(arguments: Namespace) -> None:
    """List the old versions of the games and moves tables, for a retention policy to expire."""
    warehouse = _open_warehouse(arguments)
    for version in warehouse.games.superseded() + warehouse.moves.superseded():
        print(version.uri())


def _query(arguments: Namespace) -> None:
    """Run a query on a folder of input tables, and show or save its result."""
    query = all_queries()[arguments.name]
    options = dict(arguments.set) | (
        {"output_dir": arguments.output} if arguments.output else {}
    )
    _, _, *valid_options = inspect.signature(query).parameters
    if arguments.output and "output_dir" not in valid_options:
        raise SystemExit(
            f"{arguments.name} stores nothing of its own; use --save to keep its result"
        )
    if unknown := options.keys() - valid_options:
        raise SystemExit(
            f"{arguments.name} has no option {', '.join(sorted(unknown))}; it takes {valid_options}"
        )
    result = query(_get_spark_session(), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _list(arguments: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _handle_test_report(report: Report) -> None:
    for outcome in report.outcomes:
        if outcome.status != PASS:
            print(
                f"{outcome.status:5} {outcome.check.model} {outcome.check.name}: {outcome.failures}"
            )
    report.raise_on_errors()


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse.open(_get_spark_session(), arguments.output, arguments.prefix)


def _open_loaded_warehouse(arguments: Namespace) -> Warehouse:
    """Open the warehouse and re-register its stored tables, since an in-memory catalog starts empty."""
    warehouse = _open_warehouse(arguments)
    warehouse.publish_marts()
    return warehouse


def _build_load_rules(arguments: Namespace) -> LoadRules:
    return LoadRules(
        longer_than=arguments.longer_than,
        max_length=arguments.max_length,
        opening_games=arguments.opening_games,
        per_input_rows=arguments.per_input_rows or None,
        row_cap=arguments.row_cap,
        date_format=arguments.date_format,
    )


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    data = ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of <table>.parquet inputs")

    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("--output", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--prefix", default="", help="put before the catalog names of the layers"
    )

    rules = ArgumentParser(add_help=False)
    for name, arg_type, help_text in (
        ("longer_than", int, "movetext needs more characters than this"),
        ("max_length", int, "most characters of movetext"),
        ("opening_games", int, "games that an opening needs per --per-input-rows"),
        ("per_input_rows", int, "0 makes --opening-games absolute"),
        ("row_cap", int, "read only this many rows from the start"),
        ("date_format", str, "how dates are written"),
    ):
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_RULES, name)
        rules.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: {default})",
        )

    parser = ArgumentParser(prog="plymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    archive = add_command("import", _import)
    archive.add_argument("--input", required=True, help="folder of CSV files")
    archive.add_argument(
        "--output", required=True, help="folder for the table and its quarantine"
    )

    add_command("load", _load, warehouse, rules).add_argument(
        "--input", required=True, help="folder of CSV files"
    )
    add_command("refresh", _refresh, data, warehouse, rules)
    append = add_command("append", _append, data, warehouse, rules)
    append.add_argument(
        "--batch-id", help="name of the batch; by default a digest of its rows"
    )
    add_command("merge-fixes", _merge_fixes, data, warehouse)
    add_command("repair", _repair, warehouse)
    add_command("publish", _publish, warehouse)
    add_command("superseded", _superseded, warehouse)

    models = add_command("models", _models, warehouse)
    models.add_argument(
        "--seed", help="CSV file of piece values, in place of the customary ones"
    )
    models.add_argument(
        "--as-table",
        action="append",
        default=[],
        choices=PUBLISHED_MODELS,
        metavar="MODEL",
    )

    test = add_command("test", _test, warehouse)
    test.add_argument(
        "--model",
        action="append",
        default=[],
        choices=PUBLISHED_MODELS,
        metavar="MODEL",
    )
    test.add_argument("--tag", action="append", default=[])
    test.add_argument(
        "--failures",
        action="store_true",
        help="also store the games and moves behind each failure",
    )

    database = add_command("load-database", _load_database, data, warehouse, rules)
    database.add_argument("--url", required=True, help="JDBC URL")
    database.add_argument(
        "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )

    query = add_command("query", _query, data)
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--output",
        help="folder for the tables, models or checkpoints that the query stores",
    )
    query.add_argument("--save", help="new folder for the result, as Parquet")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        help="an option, such as min_games=20",
    )
    add_command("list", _list)
    return parser
