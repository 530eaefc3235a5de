"""Run the bank's data jobs. Every command exits with 0 on success and with 1 if a load, check or input failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError, TallyhouseError
from tallyhouse.jobs import (
    deliveries,
    filings,
    loading,
    marts,
    questions,
    refresh,
    scoring,
    training,
)
from tallyhouse.ml.boosting import BoostingSettings
from tallyhouse.ml.features import labelled_transactions
from tallyhouse.ml.model import FraudModel
from tallyhouse.plans.catalog import reports
from tallyhouse.session import build_session
from tallyhouse.sources import files, schemas
from tallyhouse.sources.filing_pages import read_pages
from tallyhouse.sources.tables import (
    read_available_tables,
    read_table_with_inferred_schema,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.alerts import ControlGapMonitor
from tallyhouse.streaming.filings import FilingUpserter
from tallyhouse.streaming.increments import read_parquet_stream
from tallyhouse.streaming.scoring import DecisionLabeller, RequestScorer
from tallyhouse.streaming.transactions import (
    DailyFraudAggregator,
    BatchValidator,
    TransactionDeduplicator,
    CustomerMartUpdater,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], None]

_LANDED_INPUTS = ("calls", "filings", "transactions", "identity")

# Maps each stream name to its input schema and factory function.
_STREAMS = {
    "duplicate-guard": (
        schemas.CARD_TRANSACTIONS,
        lambda warehouse, _: TransactionDeduplicator(warehouse),
    ),
    "delivery-gate": (
        schemas.CARD_TRANSACTIONS,
        lambda warehouse, _: BatchValidator(warehouse),
    ),
    "daily-fraud": (
        schemas.CARD_TRANSACTIONS,
        lambda warehouse, options: DailyFraudAggregator(warehouse, options.keep),
    ),
    "customer-mart": (
        schemas.CARD_TRANSACTIONS,
        lambda warehouse, options: CustomerMartUpdater(warehouse, options.keep),
    ),
    "filing-upserts": (
        schemas.FILING_UPDATES,
        lambda warehouse, _: FilingUpserter(warehouse),
    ),
    "control-gap-alerts": (
        schemas.OFFER_CONTACTS,
        lambda warehouse, _: ControlGapMonitor(
            warehouse, refresh.published_marts(warehouse).read("mart_customer_360")
        ),
    ),
    "request-scorer": (
        schemas.SCORE_REQUESTS,
        lambda warehouse, options: RequestScorer(warehouse, _model(warehouse, options)),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    try:
        options.command(Warehouse(spark, options.warehouse, options.prefix), options)
    except TallyhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load landed call, filing and transaction files into the raw tables."""
    path_overrides = {
        name: getattr(options, name)
        for name in _LANDED_INPUTS
        if getattr(options, name)
    }
    landed_files = replace(
        loading.LandedFiles.under(options.landing),
        **path_overrides,
        multiline=options.multiline,
    )
    results = loading.load_all_sources(landed_files, warehouse, options.infer_types)
    failed_loaders = [result.loader for result in results if result.error]
    if failed_loaders:
        raise TallyhouseError(f"Failed loaders: {', '.join(failed_loaders)}")


def _load_extracts(warehouse: Warehouse, options: Options) -> None:
    """Load arbitrary landed CSV datasets as raw tables, inferring their schemas."""
    extract_paths = {name: f"{options.landing}/{name}.csv" for name in options.names}
    _show(
        warehouse.replace(
            "reports.extract_columns",
            loading.load_extracts(extract_paths, warehouse, options.multiline),
        )
    )


def _load_deduplicated(warehouse: Warehouse, options: Options) -> None:
    """Load transactions deduplicated by ID, filling missing values with sentinels."""
    loading.load_deduplicated_transactions(
        *_read_tables(warehouse, options, "card_transactions", "txn_identity"),
        warehouse,
    )


def _load_deliveries(warehouse: Warehouse, options: Options) -> None:
    """Incrementally load transaction deliveries, skipping those already committed."""
    deliveries.load_deliveries(
        *_read_tables(warehouse, options, "card_transactions"),
        warehouse,
        fresh=options.fresh,
    )


def _load_pages(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the regulatory table from one quarter's landed JSON pages."""
    _show(
        filings.refresh_regulatory_table(
            read_pages(warehouse.spark, options.pages), warehouse, options.report_date
        )
    )


def _upsert_filings(warehouse: Warehouse, options: Options) -> None:
    """Upsert filing_updates into the filing history, initializing it from bank_filings if needed."""
    history = filings.FilingHistory(warehouse)
    if not history.exists():
        history.replace(*_read_tables(warehouse, options, "bank_filings"))
    filings.upsert_quarter(
        *_read_tables(warehouse, options, "filing_updates"), warehouse
    )


def _write_samples(warehouse: Warehouse, options: Options) -> None:
    """Write the first rows of each raw dataset as CSV, for development."""
    loading.write_samples(
        read_available_tables(warehouse.spark, options.data, loading.SAMPLE_ORDER),
        warehouse,
    )


def _run_quality_gate(warehouse: Warehouse, options: Options) -> None:
    """Run both data quality suites, and fail if any rule is violated."""
    result = refresh.quality_gate(
        *_read_tables(warehouse, options, "card_transactions", "campaigns")
    )
    _show(result.summary)
    result.enforce()


def _build_marts(warehouse: Warehouse, options: Options) -> None:
    """Rebuild and overwrite the three marts without validation."""
    _show(
        marts.publish_marts(
            *_read_tables(warehouse, options, "card_transactions", "campaigns"),
            warehouse,
        )
    )


def _publish_marts(warehouse: Warehouse, options: Options) -> None:
    """Build the marts, and publish them only if they pass the plausibility checks."""
    raw_tables = _read_tables(warehouse, options, "card_transactions", "campaigns")
    result, _ = refresh.validate_and_publish_marts(*raw_tables, warehouse)
    result.enforce()


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Run the weekly refresh: load, build, validate, and publish only if all checks pass."""
    raw_tables = _read_tables(
        warehouse, options, "card_transactions", "campaigns", "bank_filings"
    )
    refresh.run_weekly_refresh(
        *raw_tables, warehouse, check_plausibility=options.check_plausibility
    ).enforce()


def _train(warehouse: Warehouse, options: Options) -> None:
    """Train and deploy the fraud model."""
    train_fn = (
        training.find_best_round
        if options.stop_on == "auc"
        else training.train_fraud_model
    )
    settings = BoostingSettings(
        max_rounds=options.max_rounds, partitions=options.partitions
    )
    train_fn(_read_labelled_transactions(warehouse, options), warehouse, settings)


def _release(warehouse: Warehouse, options: Options) -> None:
    """Evaluate and deploy an externally trained fraud model."""
    training.release_model(
        _model(warehouse, options),
        *_read_tables(warehouse, options, "card_transactions"),
        warehouse,
    )


def _check_model_health(warehouse: Warehouse, options: Options) -> None:
    """Show the version and AUC of the deployed fraud model, and fail if there is none."""
    health = training.model_health(warehouse)
    _show(health)
    if not health.first().model_loaded:
        raise MissingInputError("No fraud model is in service")


def _evaluate(warehouse: Warehouse, options: Options) -> None:
    """Evaluate the trained fraud model on its holdout set."""
    _show(
        training.evaluate_fraud_model(
            _read_labelled_transactions(warehouse, options), warehouse
        )
    )


def _explain(warehouse: Warehouse, options: Options) -> None:
    """Write the trained fraud model's feature attributions and rank its features."""
    _show(
        training.explain_fraud_model(
            _read_labelled_transactions(warehouse, options), warehouse
        )
    )


def _train_response(warehouse: Warehouse, options: Options) -> None:
    """Train the campaign response model and write a score for every call."""
    training.train_response_model(
        *_read_tables(warehouse, options, "campaigns"), warehouse
    )


def _score(warehouse: Warehouse, options: Options) -> None:
    """Batch-score score_requests, writing the decisions and rejected requests."""
    scoring.score_request_batch(
        *_read_tables(warehouse, options, "score_requests"),
        _model(warehouse, options),
        warehouse,
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming query over the Parquet files that arrive in a directory."""
    schema, stream_factory = _STREAMS[options.name]
    files.require_path_exists(warehouse.spark, options.inbox)
    input_stream = read_parquet_stream(warehouse.spark, options.inbox, schema)
    stream_factory(warehouse, options).start(
        input_stream, options.drain
    ).awaitTermination()


def _label_decisions(warehouse: Warehouse, options: Options) -> None:
    """Run the stream that labels served decisions with their reported outcomes."""
    labeller = DecisionLabeller(warehouse, _model(warehouse, options))
    streams = []
    for input_dir, schema in (options.requests, schemas.SCORE_REQUESTS), (
        options.outcomes,
        schemas.REQUEST_OUTCOMES,
    ):
        files.require_path_exists(warehouse.spark, input_dir)
        streams.append(read_parquet_stream(warehouse.spark, input_dir, schema))
    labeller.start(*streams, options.drain).awaitTermination()


def _report(warehouse: Warehouse, options: Options) -> None:
    """Run a predefined query, write the result to the reports layer, and show its first rows."""
    result = reports()[options.name](
        warehouse.spark, options.data or warehouse.path("raw")
    )
    _show(warehouse.replace(f"reports.{options.name}", result))


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run a SQL query on the marts, write the full result to the answers layer, and show its first rows."""
    _show(questions.run_mart_query(options.statement, options.into, warehouse))


def _list_superseded_versions(warehouse: Warehouse, options: Options) -> None:
    """List the directories of a table's superseded versions, which can be deleted once no running query reads them."""
    if options.table == filings.FILINGS:
        raise TallyhouseError(
            "Earlier releases of the filing history hold years that the current one still uses"
        )
    for version_dir in warehouse.releases(options.table).superseded():
        print(version_dir)


def _read_tables(
    warehouse: Warehouse, options: Options, *names: str
) -> list[DataFrame]:
    return [
        read_table_with_inferred_schema(
            warehouse.spark, options.data or warehouse.path("raw"), name
        )
        for name in names
    ]


def _read_labelled_transactions(warehouse: Warehouse, options: Options) -> DataFrame:
    return labelled_transactions(*_read_tables(warehouse, options, "card_transactions"))


def _model(warehouse: Warehouse, options: Options) -> FraudModel:
    if options.trees is None:
        return training.load_fraud_model(warehouse)
    files.require_path_exists(warehouse.spark, options.trees, "Model")
    return FraudModel.from_trees(warehouse.spark.read.parquet(options.trees))


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, data: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        subparser.add_argument(
            "--prefix",
            default="bank",
            help="prefix of the catalog namespaces (default: %(default)s)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if data == "required":
            subparser.add_argument(
                "--data", required=True, help="folder of raw Parquet tables"
            )
        elif data == "optional":
            subparser.add_argument(
                "--data",
                help="folder of raw Parquet tables (default: the warehouse's raw layer)",
            )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--landing",
        required=True,
        help="folder with the CSV inputs under their usual names",
    )
    for name in _LANDED_INPUTS:
        load_parser.add_argument(f"--{name}", help="this input, if it lies elsewhere")
    bool_action = argparse.BooleanOptionalAction
    load_parser.add_argument(
        "--infer-types",
        action=bool_action,
        default=True,
        help="type undeclared transaction columns",
    )
    extracts_parser = add_command("load-extracts", _load_extracts)
    extracts_parser.add_argument(
        "names",
        nargs="+",
        metavar="NAME",
        help="a dataset NAME.csv, to be stored as raw.NAME",
    )
    extracts_parser.add_argument(
        "--landing", required=True, help="folder with the datasets"
    )
    for subparser in (load_parser, extracts_parser):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    add_command("load-guarded", _load_deduplicated, data="required")
    deliveries_parser = add_command(
        "load-deliveries", _load_deliveries, data="required"
    )
    deliveries_parser.add_argument(
        "--fresh", action="store_true", help="replace the table instead of resuming"
    )
    pages_parser = add_command("load-pages", _load_pages)
    pages_parser.add_argument(
        "--pages", required=True, help="JSON files, or a .parquet table of pages"
    )
    pages_parser.add_argument(
        "--report-date",
        type=int,
        default=filings.DEFAULT_REPORT_DATE,
        help="as yyyyMMdd",
    )
    add_command("upsert-filings", _upsert_filings, data="required")
    add_command("samples", _write_samples, data="required")

    add_command("gate", _run_quality_gate, data="optional")
    add_command("build-marts", _build_marts, data="optional")
    add_command("publish-marts", _publish_marts, data="optional")
    refresh_parser = add_command("refresh", _refresh, data="required")
    refresh_parser.add_argument(
        "--check-plausibility",
        action="store_true",
        help="also halt on unbelievable mart figures",
    )

    train_parser = add_command("train", _train, data="optional")
    train_parser.add_argument(
        "--stop-on",
        choices=["loss", "auc"],
        default="loss",
        help="what must stop improving",
    )
    train_parser.add_argument(
        "--max-rounds",
        type=int,
        default=BoostingSettings.max_rounds,
        help="most trees to grow",
    )
    train_parser.add_argument(
        "--partitions",
        type=int,
        help="tasks per pass over the rows (default: by their number)",
    )
    add_command("release", _release, data="optional").add_argument(
        "--trees", required=True, help="a Parquet table of trees"
    )
    add_command("health", _check_model_health)
    add_command("evaluate", _evaluate, data="optional")
    add_command("explain", _explain, data="optional")
    add_command("train-response", _train_response, data="optional")
    score_parser = add_command("score", _score, data="required")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--keep",
        type=int,
        help="how many of this run's snapshots to retain (default: all)",
    )
    label_parser = add_command("label-decisions", _label_decisions)
    label_parser.add_argument(
        "--requests", required=True, help="folder in which scoring requests arrive"
    )
    label_parser.add_argument(
        "--outcomes", required=True, help="folder in which outcome reports arrive"
    )
    for subparser in (stream_parser, label_parser):
        subparser.add_argument(
            "--drain",
            action="store_true",
            help="stop when all files that have arrived are done",
        )
    for subparser in (score_parser, stream_parser, label_parser):
        subparser.add_argument(
            "--trees",
            help="a Parquet table of trees to score with (default: the trained model)",
        )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument(
        "statement", help='for example "SELECT count(*) FROM mart_customer_360"'
    )
    sql_parser.add_argument(
        "--into",
        default="latest",
        help="name of the answer table (default: %(default)s)",
    )
    add_command("superseded", _list_superseded_versions).add_argument(
        "table", help="for example raw.campaigns, published or models.fraud"
    )
    report_parser = add_command("report", _report, data="optional")
    report_parser.add_argument("name", choices=reports(), metavar="NAME")
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(query)}" for name, query in reports().items()
    )
    return parser
