"""Command-line interface. Run with ``python -m loanlake``, or ``spark-submit`` with this package on the path."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loanlake.corrections.amend import amend_datamart
from loanlake.corrections.run import apply_corrections
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.models.monitoring import monitor_scores
from loanlake.models.trees import PARTITIONS
from loanlake.models.versions import FAMILIES, ModelStore
from loanlake.months import DEFAULT_END, DEFAULT_START, Calendar, parse_date
from loanlake.plans.backfill import backfill, run_month
from loanlake.plans.datamart import Datamart
from loanlake.plans.erasure import RETENTION_MONTHS, erase_expired
from loanlake.plans.release import LOOKBACK_MONTHS, MIN_SHARE, ReleaseGate
from loanlake.portfolio.losses import write_provisions
from loanlake.sources.catalog import CLICKSTREAM, FINANCIALS, LOANS, SOURCES
from loanlake.sources.csv import CsvSource

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

FEATURE_TYPES = ("int", "bigint", "double", "string")

QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "corrections.queries",
    "uploads.queries",
    "features.queries",
    "quality.queries",
    "portfolio.queries",
    "models.queries",
    "streaming.queries",
)


def find_queries() -> dict[str, Query]:
    """Return the public functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [import_module(f"loanlake.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _date(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_type_declaration(text: str) -> tuple[str, str]:
    name, _, data_type = text.partition("=")
    if data_type not in FEATURE_TYPES:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=TYPE with one of {', '.join(FEATURE_TYPES)}, got {text!r}"
        )
    return name, data_type


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="root folder of the datamart"
    )

    datamart_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    datamart_args.add_argument(
        "--dpd",
        type=int,
        default=DEFAULT_LABEL.dpd,
        help="days past due that make a default",
    )
    datamart_args.add_argument(
        "--mob",
        type=int,
        default=DEFAULT_LABEL.mob,
        help="month on book at which to label",
    )

    source_args = argparse.ArgumentParser(add_help=False)
    for source in SOURCES:
        source_args.add_argument(
            f"--{source.name}",
            required=True,
            metavar="CSV",
            help=f"file or folder of {source.name}",
        )
        source_args.add_argument(
            f"--{source.name}-multiline",
            action=argparse.BooleanOptionalAction,
            help="whether quoted values hold line breaks; searched for if not given",
        )
    source_args.add_argument(
        "--feature-type",
        type=_parse_type_declaration,
        action="append",
        default=[],
        metavar="COLUMN=TYPE",
        help="a clickstream feature's type; inferred from its values if not given",
    )

    model_args = argparse.ArgumentParser(add_help=False, parents=[datamart_args])
    model_args.add_argument(
        "--family",
        choices=sorted(FAMILIES),
        default="logistic",
        help="the kind of model",
    )

    date_range_args = argparse.ArgumentParser(add_help=False)
    date_range_args.add_argument(
        "--start", type=_date, default=DEFAULT_START, help="a day of the first month"
    )
    date_range_args.add_argument(
        "--end", type=_date, default=DEFAULT_END, help="a day of the last month"
    )

    parser = argparse.ArgumentParser(
        prog="loanlake", description="Credit-risk feature and label store on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    backfill_parser = add_command(
        "backfill", _backfill, source_args, datamart_args, date_range_args
    )
    backfill_parser.add_argument(
        "--resume",
        action="store_true",
        help="redo only what an earlier attempt left unfinished",
    )
    backfill_parser.add_argument(
        "--gold-months-per-commit",
        type=int,
        metavar="N",
        help="write gold N months at a time",
    )

    monthly_parser = add_command("monthly", _monthly, source_args, datamart_args)
    monthly_parser.add_argument(
        "--date", type=_date, required=True, help="the first day of the month"
    )

    correct_parser = add_command("correct", _correct, output_args)
    correct_parser.add_argument(
        "source",
        nargs="?",
        choices=[LOANS.name, FINANCIALS.name],
        help="what is corrected",
    )
    correct_parser.add_argument(
        "corrections",
        nargs="?",
        help="its Parquet file or folder; the options take both kinds",
    )
    for source in (LOANS, FINANCIALS):
        correct_parser.add_argument(
            f"--{source.name}",
            metavar="PARQUET",
            help=f"file or folder of {source.name} corrections",
        )
    correct_parser.add_argument(
        "--amend",
        action="store_true",
        help="for a small delivery: write its rows, not its months",
    )

    release_parser = add_command("release", _release, output_args, date_range_args)
    release_parser.add_argument(
        "--min-share",
        type=float,
        default=MIN_SHARE,
        help="of the earlier months' mean counts",
    )
    release_parser.add_argument(
        "--lookback",
        type=int,
        default=LOOKBACK_MONTHS,
        help="earlier months to compare with",
    )

    erase_parser = add_command("erase", _erase, output_args)
    erase_parser.add_argument(
        "--date", type=_date, required=True, help="the day of the run"
    )
    erase_parser.add_argument(
        "--retention",
        type=int,
        default=RETENTION_MONTHS,
        help="months after the last loan row",
    )

    add_command("compact", _compact, output_args)

    train_parser = add_command("train", _train, model_args)
    train_parser.add_argument(
        "--cutoff",
        type=_date,
        required=True,
        help="the version's date; later labels are not used",
    )
    train_parser.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS,
        help="the tasks that trees are trained in",
    )

    score_parser = add_command("score", _score, model_args)
    score_parser.add_argument(
        "--start", type=_date, required=True, help="a day of the first month"
    )
    score_parser.add_argument(
        "--end", type=_date, help="a day of the last month; by default the first"
    )
    score_parser.add_argument(
        "--version", type=_date, help="the cutoff of one version to use for all months"
    )

    add_command("monitor", _monitor, model_args)

    provisions_parser = add_command("provisions", _provisions, output_args)
    provisions_parser.add_argument(
        "losses", help="Parquet file or folder of write-offs and recoveries"
    )
    provisions_parser.add_argument(
        "--date", type=_date, required=True, help="the reporting date"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder that holds the raw tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it a few rows are shown",
    )

    add_command("list", _list_queries)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("loanlake").getOrCreate()


def _build_csv_sources(options: argparse.Namespace) -> list[CsvSource]:
    option_values = vars(options)
    column_types = {CLICKSTREAM: dict(options.feature_type)}
    return [
        CsvSource(
            source,
            option_values[source.name],
            column_types.get(source, {}),
            option_values[f"{source.name}_multiline"],
        )
        for source in SOURCES
    ]


def _build_model_store(options: argparse.Namespace) -> ModelStore:
    return ModelStore(
        Datamart(_get_spark_session(), options.output),
        options.family,
        LabelDefinition(options.dpd, options.mob),
    )


def _backfill(options: argparse.Namespace) -> None:
    """Build all tables over a date range."""
    backfill(
        _get_spark_session(),
        _build_csv_sources(options),
        options.output,
        options.start,
        options.end,
        options.dpd,
        options.mob,
        resume=options.resume,
        gold_months_per_commit=options.gold_months_per_commit,
    )


def _monthly(options: argparse.Namespace) -> None:
    """Load or reprocess a single month."""
    training_set = run_month(
        _get_spark_session(),
        _build_csv_sources(options),
        options.output,
        options.date,
        options.dpd,
        options.mob,
    )
    log.info("%s has %d training rows", options.date, training_set.count())


def _correct(options: argparse.Namespace) -> None:
    """Merge corrections into any stored month, and refresh the features, labels, label history and release status."""
    if options.source and (not options.corrections or vars(options)[options.source]):
        raise SystemExit(f"give one file or folder of {options.source} corrections")
    option_values = vars(options) | {options.source: options.corrections}
    mart = Datamart(_get_spark_session(), options.output)
    paths = {source: option_values[source.name] for source in (LOANS, FINANCIALS)}
    corrections = {
        source: mart.spark.read.parquet(path) for source, path in paths.items() if path
    }
    if options.amend:
        amend_datamart(mart, corrections)
    else:
        apply_corrections(mart, corrections.get(LOANS), corrections.get(FINANCIALS))


def _release(options: argparse.Namespace) -> None:
    """Run release checks on stored months. Afterwards, training and scoring use only the months that passed."""
    gate = ReleaseGate(Datamart(_get_spark_session(), options.output))
    gate.check(
        Calendar.between(options.start, options.end),
        options.min_share,
        options.lookback,
    )


def _erase(options: argparse.Namespace) -> None:
    """Permanently delete borrowers from all tables once their retention period has expired."""
    erase_expired(
        Datamart(_get_spark_session(), options.output), options.date, options.retention
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact streaming updates into each table's base files so that other clients can read them."""
    Datamart(_get_spark_session(), options.output).compact()


def _train(options: argparse.Namespace) -> None:
    """Train a loan default model on the published months and save it, versioned by cutoff date."""
    train_params = (
        {"partitions": options.partitions} if options.family == "trees" else {}
    )
    if _build_model_store(options).train(options.cutoff, **train_params) is None:
        raise SystemExit(
            f"the labels before {options.cutoff} are not of both kinds, so no model was saved"
        )


def _score(options: argparse.Namespace) -> None:
    """Score each published month's new loans with the model version active at the time, and store the predictions."""
    months = Calendar.between(options.start, options.end or options.start)
    log.info(
        "%d new loans were scored",
        _build_model_store(options).score(months, options.version).count(),
    )


def _monitor(options: argparse.Namespace) -> None:
    """Evaluate stored predictions against the available labels and measure score drift."""
    mart = Datamart(_get_spark_session(), options.output)
    definition = LabelDefinition(options.dpd, options.mob)
    for metrics in (
        monitor_scores(mart, options.family, definition)
        .orderBy("snapshot_date")
        .collect()
    ):
        log.info("%s", metrics.asDict())


def _provisions(options: argparse.Namespace) -> None:
    """Write the loss provision for every loan that is active on the reporting date."""
    mart = Datamart(_get_spark_session(), options.output)
    write_provisions(
        mart,
        mart.silver(LOANS).read(),
        mart.spark.read.parquet(options.losses),
        options.date,
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a directory of raw Parquet tables."""
    result = find_queries()[options.name](_get_spark_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in find_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanlake").setLevel(logging.INFO)
    options.run(options)
