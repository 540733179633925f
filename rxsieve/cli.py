"""Command-line interface: one subcommand per job, plus ``query`` for every check and report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators import defects, findings, gate
from rxsieve.operators.dashboard import drill_through
from rxsieve.plans import control_testing, end_to_end, loading, reporting, validation
from rxsieve.plans.claim_store import ClaimStore
from rxsieve.plans.cleansing import deduplicate_claims, quarantine_split
from rxsieve.queries import Query, all_queries
from rxsieve.schema import require_columns
from rxsieve.session import build_session
from rxsieve.sources.claims_csv import write_claims_csv
from rxsieve.sources.tables import scan_claims, write_table
from rxsieve.streaming import billing, quality
from rxsieve.streaming.monitor import message_stream
from rxsieve.workspace import checkpoint

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MONITORS = {
    "rule-alerts": quality.RuleAlerts,
    "hourly-error-rate": quality.HourlyErrorRate,
    "live-kpis": quality.LiveKpis,
    "duplicate-billing": billing.DuplicateBilling,
    "reversal-matches": billing.ReversalMatches,
    "rejection-bursts": billing.RejectionBursts,
}

_PATH_ARG_HELP = {
    "inbox": "folder of delivered CSV files",
    "claims": "claims table: a Parquet path (anything with a slash) or a name in the catalog",
    "messages": "Parquet file or folder of claim messages",
    "output": "folder for the job's tables",
}


def _claims(spark: SparkSession, table: str) -> DataFrame:
    return (
        require_columns(spark.read.parquet(table))
        if "/" in table
        else scan_claims(spark, table)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the resumable pipeline from CSV to checks, dashboard tables, findings and a grade."""
    return end_to_end.end_to_end_run(spark, args.inbox, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite a named claims table with the contents of all CSV files."""
    return loading.load_claims_csv(spark, args.inbox, args.output, args.table)


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new CSV files and show the ingestion ledger."""
    loader = loading.FileLoader(spark, args.output)
    loader.load_new_files(args.inbox)
    return loader.ledger().orderBy("file_name")


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the eleven validation checks and write their results."""
    _claims(spark, args.claims).createOrReplaceTempView("claims_to_validate")
    return validation.validation_suite(spark, "claims_to_validate", args.output)


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the quality gate's checks, and exit with an error if one of them fails."""
    limits = gate.DEFAULT_LIMITS | dict(args.limit)
    checks = checkpoint(gate.quality_gate(_claims(spark, args.claims), limits))
    checks.show(len(limits))
    if failed := [check.check_name for check in checks.collect() if not check.passed]:
        raise SystemExit(f"The quality gate failed: {', '.join(failed)}")


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard's tables from CSV files."""
    return reporting.refresh_dashboard(spark, args.inbox, args.output)


def _drill_down(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List flagged claims filtered by status and plans, from a dashboard or a claims table."""
    if args.dashboard is not None:
        flagged_df = reporting.drill(spark, args.dashboard, args.status, args.plan)
    else:
        flagged_df = drill_through(_claims(spark, args.claims), args.status, args.plan)
    return write_table(flagged_df, args.output) if args.output else flagged_df


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split claims into accepted and quarantined records."""
    return (
        quarantine_split(_claims(spark, args.claims), args.output)
        .groupBy("destination")
        .count()
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate claims by member, drug and date."""
    deduped_df = deduplicate_claims(
        _claims(spark, args.claims), f"{args.output}/claims"
    )
    return deduped_df.groupBy("occurrences").count().orderBy("occurrences")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write claims as CSV files with a header row."""
    write_claims_csv(_claims(spark, args.claims), f"{args.output}/csv")


def _inject_defects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a labelled test set by injecting defects into a sample of the clean claims."""
    weights = dict(args.weight) if args.weight else None
    injected_df = control_testing.plant_labelled_defects(
        _claims(spark, args.claims), args.output, args.rate, weights, args.seed
    )
    return findings.flag_counts(injected_df)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply one numbered batch of messages to a claim store, creating it on first use."""
    store = ClaimStore(spark, args.output)
    store.create(_claims(spark, args.claims))
    store.apply(spark.read.parquet(args.messages), args.batch)
    if args.publish:
        write_table(store.read(), args.publish)
    return store.changes(args.batch).groupBy("sign").count()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a streaming monitor on claim messages."""
    monitor_class = MONITORS[args.monitor]
    needs_history = monitor_class is billing.DuplicateBilling
    if needs_history and args.history is None:
        raise SystemExit(f"{args.monitor} needs --history")
    history = [_claims(spark, args.history)] if needs_history else []
    monitor = monitor_class(spark, args.output, *history)
    messages = message_stream(spark, args.messages, max_delay=args.max_delay)
    if args.every is None:
        return monitor.catch_up(messages)
    monitor.run(messages, processingTime=args.every)
    return None


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    query = all_queries()[args.name]
    result = query(spark, args.data, **_parse_query_params(query, args.set))
    return write_table(result, f"{args.output}/{args.name}") if args.output else result


def _parse_query_params(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse each NAME=VALUE as the type of that parameter's default; lists are comma-separated."""
    _, _, *optional = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional}
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"No parameter {name}; the query takes {list(defaults) or 'none'}"
            )
        type_ = type(defaults[name])
        parameters[name] = (
            tuple(filter(None, text.split(","))) if type_ is tuple else type_(text)
        )
    return parameters


def _parse_named_number(text: str) -> tuple[str, float]:
    name, number = text.split("=")
    return name, float(number)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rxsieve", description="Pharmacy claims quality on Spark"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    add_command("run", _run, "inbox", "output")
    add_command("load", _load, "inbox", "output").add_argument(
        "--table", default="claims"
    )
    add_command("append", _append, "inbox", "output")
    add_command("validate", _validate, "claims", "output")
    add_command("dashboard", _dashboard, "inbox", "output")
    add_command("quarantine", _quarantine, "claims", "output")
    add_command("deduplicate", _deduplicate, "claims", "output")
    add_command("export", _export, "claims", "output")

    drill = add_command("drill", _drill_down)
    source = drill.add_mutually_exclusive_group(required=True)
    source.add_argument("--dashboard", help="output folder of the dashboard command")
    source.add_argument("--claims", help=_PATH_ARG_HELP["claims"])
    status = drill.add_mutually_exclusive_group(required=True)
    status.add_argument("--status", help="a slice of the status chart, spelt exactly")
    status.add_argument(
        "--no-status", action="store_true", help="the claims without a status"
    )
    drill.add_argument(
        "--plan", action="append", default=[], help="may be repeated; default: all"
    )
    drill.add_argument("--output", help="path at which to store the claims")

    add_command("gate", _gate, "claims").add_argument(
        "--limit",
        type=_parse_named_number,
        action="append",
        default=[],
        metavar="CHECK=PERCENT",
    )

    inject = add_command("plant", _inject_defects, "claims", "output")
    inject.add_argument("--rate", type=float, default=defects.DEFAULT_RATE)
    inject.add_argument("--seed", type=int, default=defects.DEFAULT_SEED)
    inject.add_argument(
        "--weight", type=_parse_named_number, action="append", metavar="DEFECT=WEIGHT"
    )

    merge = add_command("merge", _merge, "claims", "messages", "output")
    merge.add_argument(
        "--batch", type=int, required=True, help="rises with every new batch"
    )
    merge.add_argument(
        "--publish", help="path at which to store the merged claims as one table"
    )

    watch = add_command("watch", _watch, "messages", "output")
    watch.add_argument("monitor", choices=MONITORS)
    watch.add_argument("--history", help=_PATH_ARG_HELP["claims"])
    watch.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    watch.add_argument(
        "--max-delay", help='bound the state by a lateness such as "14 days"'
    )

    queries = dict(sorted(all_queries().items()))
    query = add_command("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:29}{query_fn.__doc__}" for name, query_fn in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--data", required=True, help="folder with claims.parquet and other tables"
    )
    query.add_argument(
        "--output", help="folder in which to store the result under its name"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rxsieve").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=60)
