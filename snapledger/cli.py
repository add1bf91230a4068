"""Load feeds into validated tables and report on them.

Exit status: 0 success; 1 failure; 2 missing or invalid settings; 3 snapshot or file rejected.
Secrets come from the environment: API_KEY, and DB_USER and DB_PASSWORD with either DB_URL or
DB_NAME, DB_HOST and DB_PORT. DB_DRIVER sets the JDBC driver class for non-PostgreSQL databases.
"""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from snapledger import catalog
from snapledger.contract import TRANSACTIONS
from snapledger.errors import LoadRefused, MissingSettings
from snapledger.operators.snapshots import snapshot_ids
from snapledger.plans.conversions import PREVIEW_ROWS
from snapledger.plans.daily import DailyRun, todays_run_id
from snapledger.plans.database_load import mirror
from snapledger.plans.extract import extract_snapshots, staging_export
from snapledger.plans.file_insert import checked_file_insert
from snapledger.plans.refresh import load_text_records
from snapledger.plans.reruns import reload_snapshot
from snapledger.plans.roster import (
    RESPONSES_TABLE,
    GREETING,
    ROSTER_RETRIES,
    announce_rosters,
    poll_rosters,
)
from snapledger.plans.steps import Retries, resume_or_create_run, run_steps
from snapledger.plans.target import set_up, target_table
from snapledger.quality.gates import enforce_counts, enforce_quality
from snapledger.session import build_session
from snapledger.settings import database_from_env, database_settings, require_settings
from snapledger.sinks.database import DatabaseTable
from snapledger.sinks.table import Table, register_tables, save_table
from snapledger.sources.csv_records import read_csv_folder, staged_records
from snapledger.sources.http import (
    fetch_pages,
    build_page_requests,
    build_poll_requests,
    poll_sources,
)
from snapledger.sources.roster import read_fallback
from snapledger.sources.tables import (
    FEED_RESPONSES,
    ROSTER_FALLBACK,
    ROSTER_RESPONSES,
    STAGING_FILES,
    WIRE_TRANSACTIONS,
)
from snapledger.streaming.runner import FILES_PER_BATCH, Pace

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the target table if missing, also in the database if configured; print its schema."""
    if args.database:
        set_up(DatabaseTable(spark, args.database))
    for column in set_up(target_table(spark, args.warehouse)):
        print(*column, sep="\t")


def extract(spark: SparkSession, args: Namespace) -> None:
    """Parse the feed's pages, recompute the totals and stage each snapshot as CSV."""
    run_dir = resume_or_create_run(spark, f"{args.warehouse}/extracts/{args.run_id}")

    def stage() -> None:
        responses = _feed(spark, args, run_dir)
        staging = staging_export(spark, args.warehouse, args.single_file)
        extracted = extract_snapshots(responses, staging)
        print(f"{extracted.record_count} records in", *staging.folders(), sep="\n")
        staging.read().show(PREVIEW_ROWS, truncate=False)
        _check_latest_snapshot_loaded(
            snapshot_ids(responses), max(extracted.snapshot_ids, default=None)
        )

    run_steps(spark, run_dir, [stage], Retries(count=0))


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the table from staged files or --csv, also in the database if configured."""
    if args.csv:
        records = read_csv_folder(spark, args.csv, TRANSACTIONS.names).withColumns(
            {"snapshot_id": lit(args.snapshot_id).cast("bigint")}
        )
        input_ids = [args.snapshot_id]
        quarantine = "quarantine_files"
    else:
        records = staged_records(spark, args.input, "snapshot_id")
        input_ids = snapshot_ids(STAGING_FILES.read(spark, args.input))
        quarantine = "quarantine_text"
    table = target_table(spark, args.warehouse)
    audit = load_text_records(table, records, f"{args.warehouse}/{quarantine}")
    if args.database and table.parts:
        mirror(table, args.database)
    _check_latest_snapshot_loaded(input_ids, max(audit.sound, default=None))


def reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the table with the data landed so far for any snapshot, even a live or old one."""
    reload_snapshot(
        WIRE_TRANSACTIONS.read(spark, args.input), args.snapshot, args.warehouse
    )
    if args.database:
        mirror(target_table(spark, args.warehouse), args.database)


def insert(spark: SparkSession, args: Namespace) -> None:
    """Append each newly staged file to the table atomically."""
    outcomes = checked_file_insert(spark, args.input, args.warehouse, strict=True)
    outcomes.groupBy("outcome").count().show()


def check(spark: SparkSession, args: Namespace) -> None:
    """Fail if the loaded table is empty, and warn if it has null keys."""
    print(enforce_quality(target_table(spark, args.warehouse).read()).asDict())
    if args.database:
        print(
            enforce_counts(
                DatabaseTable(spark, args.database).quality_counts()
            ).asDict()
        )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run setup, extract, load and check. Resumes an interrupted run; reruns a completed one."""
    fetch_feed = partial(_feed, spark, args)
    daily_run = DailyRun(spark, fetch_feed, args.warehouse, args.run_id, args.database)
    daily_run.execute(Retries(delay_seconds=args.retry_delay))
    _check_latest_snapshot_loaded(
        snapshot_ids(fetch_feed(daily_run.run_dir)), daily_run.published_snapshot()
    )


def poll(spark: SparkSession, args: Namespace) -> None:
    """Fetch the roster from each --poll source, publish the results and show a daily summary."""
    requests = build_poll_requests(spark, args.poll)
    fallback = read_fallback(spark, args.fallback)
    daily_summary = poll_rosters(requests, fallback, args.warehouse)
    daily_summary.orderBy(desc("poll_date")).show(args.show, truncate=False)


def roster(spark: SparkSession, args: Namespace) -> None:
    """Write one message per person from --poll, --input or stored polls, in order of precedence."""
    if args.fallback:
        fallback = read_fallback(spark, args.fallback)
    else:
        fallback = ROSTER_FALLBACK.read(spark, args.input)
    landing_dir = f"{args.warehouse}/{RESPONSES_TABLE}"
    if args.poll:
        requests = build_poll_requests(spark, args.poll)
        polls = poll_sources(requests, landing_dir).join(
            requests, "request_id", "left_semi"
        )
    elif args.input:
        polls = ROSTER_RESPONSES.read(spark, args.input)
    else:
        polls = Table.open(spark, landing_dir).read()

    def announce() -> None:
        messages = announce_rosters(polls, fallback, args.warehouse, args.greeting)
        messages.join(polls, "request_id", "left_semi").show(args.show, truncate=False)

    Retries(ROSTER_RETRIES, args.retry_delay).run(announce)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job shown by `list` and print its result."""
    job = catalog.discover_jobs()[args.job]
    trigger = Pace(args.every, args.files_per_batch)
    options = {
        "out_dir": args.warehouse,
        "pace": trigger,
        "database": args.database,
        "strict": True,
    }
    kwargs = {
        name: value
        for name, value in options.items()
        if catalog.accepts_parameter(job, name)
    }
    result = job(spark, args.input, **kwargs)
    if args.save:
        result = save_table(result, f"{args.warehouse}/{args.save}")
    result.show(args.show, truncate=False)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse's tables by name."""
    register_tables(spark, args.warehouse)
    spark.sql(args.statement).show(args.show, truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small appended files into fewer, evenly sized files."""
    Table.open(spark, f"{args.warehouse}/{args.table}").compact()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories not referenced by a table's current version, without deleting them."""
    for folder in Table.open(spark, f"{args.warehouse}/{args.table}").unused_folders():
        print(folder)


def main(
    argv: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> int:
    """Run one command and return its exit status. Settings are validated before Spark starts."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapledger").setLevel(logging.INFO)
    args = _build_parser(environ).parse_args(argv)
    if args.action is None:
        for name, job in catalog.discover_jobs().items():
            print(f"{name:29}{catalog.summary(job)}")
        return 0
    try:
        require_settings(**_get_required_settings(args), **database_settings(environ))
        args.database = database_from_env(environ)
        args.action(build_session(f"snapledger {args.action.__name__}"), args)
    except MissingSettings as error:
        log.error("%s", error)
        return 2
    except LoadRefused as error:
        log.error("%s", error)
        return 3
    except Exception:
        log.exception("%s failed", args.action.__name__)
        return 1
    return 0


def _feed(spark: SparkSession, args: Namespace, run_dir: str) -> DataFrame:
    if not args.url:
        return FEED_RESPONSES.read(spark, args.input)
    requests = build_page_requests(spark, args.url, args.pages, args.snapshot_id)
    landing_dir = f"{run_dir}/answers_{args.snapshot_id}"
    return fetch_pages(
        requests, landing_dir, args.api_key, retry_delay=args.retry_delay
    )


def _check_latest_snapshot_loaded(input_ids: list[int], loaded_id: int | None) -> None:
    if input_ids and (loaded_id is None or loaded_id < max(input_ids)):
        raise LoadRefused(
            f"snapshot {max(input_ids)} is unsound or older than the table's"
        )


def _get_required_settings(args: Namespace) -> dict[str, str | None]:
    required = {"--warehouse (SNAPLEDGER_WAREHOUSE)": args.warehouse}
    if getattr(args, "url", None):
        required["API_KEY"] = args.api_key
    elif args.action is poll:
        required |= {"--poll": args.poll, "--fallback": args.fallback}
    elif "input" in args and not (
        getattr(args, "csv", None) or getattr(args, "fallback", None)
    ):
        required["--input (SNAPLEDGER_INPUT)"] = args.input
    return required


def _build_parser(environ: Mapping[str, str]) -> ArgumentParser:
    today = int(datetime.now(UTC).strftime("%Y%m%d"))
    options = {
        "job": {"choices": list(catalog.discover_jobs()), "metavar": "job"},
        "snapshot": {"type": int, "help": "the snapshot's id"},
        "statement": {"help": "a Spark SQL query"},
        "table": {"help": "the table's folder in the warehouse"},
        "--warehouse": {
            "default": environ.get("SNAPLEDGER_WAREHOUSE"),
            "help": "output folder",
        },
        "--input": {
            "default": environ.get("SNAPLEDGER_INPUT"),
            "help": "folder of landed tables",
        },
        "--url": {
            "help": "fetch from here instead of reading --input; may hold {page}"
        },
        "--pages": {"type": int, "default": 1, "help": "how many pages to fetch"},
        "--snapshot-id": {
            "type": int,
            "default": today,
            "help": "higher is newer; yyyymmdd",
        },
        "--run-id": {
            "default": todays_run_id(),
            "help": "names the run; default the UTC date",
        },
        "--retry-delay": {
            "type": float,
            "default": RETRY_DELAY_SECONDS,
            "help": "in seconds",
        },
        "--single-file": {
            "action": "store_true",
            "help": "write one file per snapshot",
        },
        "--csv": {
            "help": "load this folder as one snapshot instead of reading --input"
        },
        "--poll": {
            "action": "append",
            "metavar": "URL",
            "help": "a roster source; repeatable",
        },
        "--fallback": {
            "metavar": "FILE",
            "help": "a JSON list of objects with craft and name",
        },
        "--greeting": {"default": GREETING, "help": "ends every sentence"},
        "--every": {
            "help": 'keep a stream running, with a batch this often, such as "1 minute"'
        },
        "--files-per-batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "for a stream",
        },
        "--save": {
            "metavar": "TABLE",
            "help": "keep the result as this table of the warehouse",
        },
        "--show": {"type": int, "default": 20, "help": "how many rows to print"},
    }
    fetch_options = [
        "--input",
        "--url",
        "--pages",
        "--snapshot-id",
        "--run-id",
        "--retry-delay",
    ]
    commands: dict[Callable, list[str]] = {
        daily: fetch_options,
        setup: [],
        extract: [*fetch_options, "--single-file"],
        load: ["--input", "--csv", "--snapshot-id"],
        reload: ["snapshot", "--input"],
        insert: ["--input"],
        check: [],
        poll: ["--poll", "--fallback", "--show"],
        roster: [
            "--input",
            "--poll",
            "--fallback",
            "--greeting",
            "--retry-delay",
            "--show",
        ],
        run: ["job", "--input", "--every", "--files-per-batch", "--save", "--show"],
        sql: ["statement", "--show"],
        compact: ["table"],
        unused: ["table"],
    }
    parser = ArgumentParser(
        "snapledger", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.set_defaults(action=None, api_key=environ.get("API_KEY"))
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, option_names in commands.items():
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        for name in [*option_names, "--warehouse"]:
            subparser.add_argument(name, **options[name])
    subparsers.add_parser("list", help="Name the jobs and say what each does.")
    return parser
