"""Command-line interface with one subcommand per job, plus ``query`` for the named queries."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turfworks.alignment.jobs import run_alignment, staff_territories
from turfworks.alignment.standing import track_standing_requests
from turfworks.alignment.streams import track_skill_assignments, track_zip_assignments
from turfworks.catalogue import discover_queries
from turfworks.crm.accounts import get_current_links, get_location_ids, locations
from turfworks.crm.territories import TerritoryTables
from turfworks.delisting.jobs import delist, realign_delisted
from turfworks.delisting.scope import Delisting
from turfworks.forecast.forest import ForestSettings
from turfworks.forecast.games import read_game_logs
from turfworks.forecast.jobs import ExperimentConfig, forecast_players, track_form
from turfworks.hierarchy.managers import COMPANY_KEYWORDS, audit_managers
from turfworks.hierarchy.roles import TOP_ROLE
from turfworks.lineup.jobs import forecast_and_select_rosters
from turfworks.lineup.rosters import POSITION_QUOTAS, SALARY_CAP, RosterRules
from turfworks.migration.jobs import audit_allowed_values, reconcile, track_mismatches
from turfworks.migration.mapping import with_picklist_sheets
from turfworks.migration.records import DEFAULT_CUTOFF
from turfworks.owner_queue.jobs import drain_queue, update_file_ledger, log_owner_writes
from turfworks.ownership.jobs import realign
from turfworks.ownership.realign import VERTICAL_SKILLS
from turfworks.renumbering.jobs import rename_territories
from turfworks.session import build_session
from turfworks.sources.csv import CsvFormat
from turfworks.sources.sheets import SheetFormat, import_table
from turfworks.sources.store import Run, TableStore
from turfworks.sources.tables import ALL_SCHEMAS, read_table, read_tables, stream_table
from turfworks.titles.jobs import (
    ensure_model,
    extract_arriving_artists,
    extract_artists,
)

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34}{query.__doc__}")
        return
    options.command(build_session(options.master), options).show(truncate=60)


def _cmd_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over exported tables without modifying them."""
    result = discover_queries()[options.name](spark, options.tables)
    return _write_and_reload(result, options.output) if options.output else result


def _cmd_import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import CSV sheets with custom headers into one of the input tables."""
    sheet_format = SheetFormat(options.encoding)
    rows, invalid_cells = import_table(
        spark, options.sheets, options.table, dict(options.column), sheet_format
    )
    table = _write_and_reload(rows, f"{options.tables}/{options.table}.parquet")
    quarantine_path = f"{options.tables}/{options.table}_unreadable_cells.parquet"
    if count := _write_and_reload(invalid_cells, quarantine_path).count():
        print(f"{count} cells could not be read and are null; see {quarantine_path}")
    return table


def _cmd_align(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply new request sheets and queue the resulting owner changes."""
    run = _create_run(spark, options)
    links, tables = _load_current_state(run, options)
    users = read_table(spark, options.tables, "crm_users")
    sheet_format = SheetFormat(options.encoding)
    verticals = dict(options.vertical)
    return run_alignment(
        options.sheets,
        options.queue,
        tables,
        links,
        users,
        run,
        sheet_format,
        verticals,
    )


def _cmd_staff(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create requested territories and assign catalogue skills without changing zip mappings."""
    requests, catalogue, users = read_tables(
        spark, options.tables, "request_rows", "skill_catalogue", "crm_users"
    )
    return staff_territories(
        requests,
        catalogue,
        TerritoryTables.read(spark, options.tables),
        users,
        _create_run(spark, options),
    )


def _cmd_realign(spark: SparkSession, options: Namespace) -> DataFrame:
    """Queue an owner change for every location assigned to the wrong owner."""
    run = _create_run(spark, options)
    links, tables = _load_current_state(run, options)
    changed_only = not options.all
    verticals = dict(options.vertical)
    return realign(
        links, tables, run, options.queue, options.territory, changed_only, verticals
    )


def _cmd_drain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply pending queue files to the location table."""
    links, users = read_tables(spark, options.tables, "account_links", "crm_users")
    store = TableStore(spark, options.store)
    return drain_queue(options.queue, locations(links, "owner_id"), users, store)


def _cmd_delist(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delist a national account."""
    run = _create_run(spark, options)
    links, tables = _load_current_state(run, options)
    delisting = Delisting(options.number, options.manager, options.site_name)
    scope = delist(
        delisting, links, read_table(spark, options.tables, "crm_users"), tables, run
    )
    if options.queue:
        realign_delisted(
            delisting, links, tables, run, options.queue, dict(options.vertical)
        )
    return scope


def _cmd_renumber(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rename the territories of misnamed districts."""
    territories = read_table(spark, options.tables, "territories")
    return rename_territories(territories, _create_run(spark, options))


def _cmd_reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile migrated records against their source records."""
    records, mappings = read_tables(
        spark, options.tables, "migration_records", "field_mappings"
    )
    if options.picklists:
        mappings = with_picklist_sheets(mappings, options.picklists)
    return reconcile(
        records, mappings, _create_run(spark, options), options.object, options.cutoff
    )


def _values(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count occurrences of each allowed value and find stored values that are not allowed."""
    records, allowed_values = read_tables(
        spark, options.tables, "migration_records", "allowed_values"
    )
    return audit_allowed_values(records, allowed_values, _create_run(spark, options))


def _cmd_managers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the hierarchy levels from each user's role up to their manager's role."""
    role_edges, users = read_tables(spark, options.tables, "role_edges", "crm_users")
    return audit_managers(
        role_edges,
        users,
        _create_run(spark, options),
        options.root,
        options.company_word,
    )


def _cmd_forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Select features from the numeric columns of a game log and forecast every player."""
    csv_format = CsvFormat(options.encoding, options.line_breaks)
    run = _create_run(spark, options)
    return forecast_players(
        read_game_logs(spark, options.games, csv_format, run),
        run,
        *_build_model_config(options),
    )


def _cmd_lineups(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast players and select the best roster for each slate."""
    rules = RosterRules(dict(options.quota), options.cap, options.exclude)
    csv_format = CsvFormat(options.encoding, options.line_breaks)
    run = _create_run(spark, options)
    return forecast_and_select_rosters(
        options.games,
        options.salaries,
        run,
        rules,
        *_build_model_config(options),
        csv_format,
    )


def _cmd_artists(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract artist names from event titles."""
    csv_format = CsvFormat(options.encoding, options.line_breaks)
    return extract_artists(
        options.titles, options.model, _create_run(spark, options), csv_format
    )


def _cmd_track_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge new request sheets into the requested zip and skill assignments."""
    store = TableStore(spark, options.store)
    tables = TerritoryTables.read(spark, options.tables).before(store.run(options.job))
    users = read_table(spark, options.tables, "crm_users")
    sheet_format = SheetFormat(options.encoding)
    track_skill_assignments(options.sheets, tables, users, store, sheet_format)
    return track_zip_assignments(options.sheets, tables, store, sheet_format)


def _cmd_track_standing(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge new manually completed sheets into the standing request for each zip, skill and manager."""
    store = TableStore(spark, options.store)
    tables = TerritoryTables.read(spark, options.tables).before(store.run(options.job))
    users = read_table(spark, options.tables, "crm_users")
    sheet_format = SheetFormat(options.encoding)
    submissions = (
        read_table(spark, options.tables, "sheet_hand_ins")
        if options.registered
        else None
    )
    return track_standing_requests(
        options.sheets, tables, users, store, submissions, sheet_format
    )


def _cmd_track_queue(spark: SparkSession, options: Namespace) -> DataFrame:
    """Record new queue files in the ledger and the owner write log without applying them."""
    links, users = read_tables(spark, options.tables, "account_links", "crm_users")
    store = TableStore(spark, options.store)
    log_owner_writes(options.queue, get_location_ids(links), users, store)
    return update_file_ledger(options.queue, store)


def _cmd_track_mismatches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the running mismatch counts from newly exported migration record files."""
    records, mappings = read_tables(
        spark, options.tables, "migration_records", "field_mappings"
    )
    record_stream = stream_table(spark, options.tables, "migration_records")
    return track_mismatches(
        record_stream,
        records,
        mappings,
        TableStore(spark, options.store),
        options.cutoff,
    )


def _cmd_track_form(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each player's current form from newly exported game log files."""
    return track_form(
        stream_table(spark, options.tables, "game_logs"),
        TableStore(spark, options.store),
    )


def _cmd_track_artists(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract artist names from newly exported event title files."""
    ensure_model(read_table(spark, options.tables, "event_titles"), options.model)
    title_stream = stream_table(spark, options.tables, "event_titles")
    return extract_arriving_artists(
        title_stream, options.model, TableStore(spark, options.store)
    )


def _create_run(spark: SparkSession, options: Namespace) -> Run:
    run = TableStore(spark, options.store).run(options.job, options.run_time)
    print(f"To resume this run after a failure, add --run-time {run.time.isoformat()}")
    return run


def _load_current_state(
    run: Run, options: Namespace
) -> tuple[DataFrame, TerritoryTables]:
    spark = run.store.spark
    links = get_current_links(
        read_table(spark, options.tables, "account_links"), run.store
    )
    return links, TerritoryTables.read(spark, options.tables).before(run)


def _build_model_config(options: Namespace) -> tuple[ForestSettings, ExperimentConfig]:
    config = ExperimentConfig(
        options.statistic,
        options.threshold,
        options.overlapping_split,
        options.target,
        options.ignore,
    )
    return ForestSettings(options.trees, options.depth, options.seed), config


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_vertical_skill(text: str) -> tuple[str, int | None]:
    vertical, code = _parse_key_value(text)
    return vertical, int(code) if code else None


def _parse_quota(text: str) -> tuple[str, int]:
    position, count = _parse_key_value(text)
    return position, int(count)


_ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "a name that `list` shows",
    },
    "table": {"choices": sorted(ALL_SCHEMAS)},
    "--tables": {"required": True, "help": "folder of exported <table>.parquet"},
    "--store": {
        "required": True,
        "help": "folder for the job's tables, logs and quarantines",
    },
    "--sheets": {"required": True, "help": "folder of CSV sheets"},
    "--queue": {"required": True, "help": "folder of queued owner changes"},
    "--games": {
        "required": True,
        "help": "game logs, as CSV or as an imported .parquet",
    },
    "--salaries": {
        "required": True,
        "help": "salary lists, as CSV or as an imported .parquet",
    },
    "--titles": {
        "required": True,
        "help": "event titles, as CSV or as an imported .parquet",
    },
    "--model": {
        "required": True,
        "help": "folder of the tagger, which is trained if it does not exist",
    },
    "--output": {"help": "new folder to write the result to as Parquet"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the run; default: now",
    },
    "--encoding": {"default": "utf-8"},
    "--column": {
        "type": _parse_key_value,
        "nargs": "+",
        "required": True,
        "metavar": "COLUMN=HEADING",
    },
    "--no-line-breaks": {
        "dest": "line_breaks",
        "action": "store_false",
        "help": "no cell holds a line break, so several tasks may share a large file",
    },
    "--vertical": {
        "type": _parse_vertical_skill,
        "nargs": "+",
        "default": VERTICAL_SKILLS.items(),
        "metavar": "VERTICAL=SKILL",
        "help": "the skill code that serves each vertical; without a code it is never realigned",
    },
    "--registered": {
        "action": "store_true",
        "help": "take the sheets' times from the table sheet_hand_ins",
    },
    "--territory": {"nargs": "+", "help": "names of the territories; default: all"},
    "--all": {
        "action": "store_true",
        "help": "also queue the owners that are already right",
    },
    "--number": {"nargs": "+", "default": [], "help": "national account numbers"},
    "--manager": {"required": True, "help": "user id of the account's manager"},
    "--site-name": {
        "nargs": "+",
        "default": [],
        "help": "names that the manager's sites go by",
    },
    "--realign-into": {
        "dest": "queue",
        "help": "realign the touched territories into this queue folder",
    },
    "--object": {"help": "default: all objects"},
    "--picklists": {
        "help": "folder of <object>.csv sheets with further translation rules"
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": "end of trial loads",
    },
    "--root": {"default": TOP_ROLE, "help": "the top role"},
    "--company-word": {
        "nargs": "+",
        "default": COMPANY_KEYWORDS,
        "help": "words that choose the companies",
    },
    "--quota": {
        "type": _parse_quota,
        "nargs": "+",
        "default": POSITION_QUOTAS.items(),
        "metavar": "POSITION=COUNT",
    },
    "--cap": {"type": int, "default": SALARY_CAP, "help": "salary cap"},
    "--exclude": {"nargs": "+", "default": [], "help": "players never to pick"},
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--depth": {
        "type": int,
        "default": ForestSettings.depth,
        "help": "of the trees; at most 30",
    },
    "--statistic": {
        "nargs": "+",
        "help": "the columns to screen; default: all numeric ones",
    },
    "--ignore": {"nargs": "+", "default": [], "help": "numeric columns not to screen"},
    "--target": {"default": ExperimentConfig.target, "help": "the column to forecast"},
    "--threshold": {
        "type": float,
        "default": ExperimentConfig.threshold,
        "help": "share that a statistic must explain",
    },
    "--overlapping-split": {
        "action": "store_true",
        "help": "train on the last games and test on the first",
    },
    "--seed": {"type": int, "default": ForestSettings.seed},
}

_MODEL_ARGUMENTS = "--target --statistic --ignore --threshold --overlapping-split --trees --depth --seed"

_COMMANDS: dict[str, tuple[Command, str]] = {
    "query": (_cmd_query, "name --tables --output"),
    "import": (_cmd_import, "table --sheets --tables --column --encoding"),
    "align": (
        _cmd_align,
        "--tables --store --sheets --queue --encoding --vertical --run-time",
    ),
    "staff": (_cmd_staff, "--tables --store --run-time"),
    "realign": (
        _cmd_realign,
        "--tables --store --queue --territory --all --vertical --run-time",
    ),
    "drain": (_cmd_drain, "--tables --store --queue"),
    "delist": (
        _cmd_delist,
        "--tables --store --number --manager --site-name --realign-into --vertical --run-time",
    ),
    "renumber": (_cmd_renumber, "--tables --store --run-time"),
    "reconcile": (
        _cmd_reconcile,
        "--tables --store --object --picklists --cutoff --run-time",
    ),
    "values": (_values, "--tables --store --run-time"),
    "managers": (_cmd_managers, "--tables --store --root --company-word --run-time"),
    "forecast": (
        _cmd_forecast,
        f"--games --store --encoding --no-line-breaks {_MODEL_ARGUMENTS} --run-time",
    ),
    "lineups": (
        _cmd_lineups,
        f"--games --salaries --store --encoding --no-line-breaks {_MODEL_ARGUMENTS} --quota --cap --exclude --run-time",
    ),
    "artists": (
        _cmd_artists,
        "--titles --model --store --encoding --no-line-breaks --run-time",
    ),
    "track-requests": (_cmd_track_requests, "--tables --store --sheets --encoding"),
    "track-standing": (
        _cmd_track_standing,
        "--tables --store --sheets --registered --encoding",
    ),
    "track-queue": (_cmd_track_queue, "--tables --store --queue"),
    "track-mismatches": (_cmd_track_mismatches, "--tables --store --cutoff"),
    "track-form": (_cmd_track_form, "--tables --store"),
    "track-artists": (_cmd_track_artists, "--tables --store --model"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="turfworks")
    parser.add_argument("--master", help="Spark master, unless the launcher sets it")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
