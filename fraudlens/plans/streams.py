"""Streaming jobs that replay stored tables and stop once all available data is processed.

Each job replays its tables in arrival order in about ``batches`` micro-batches, and checkpoints under ``out``.
:mod:`fraudlens.plans.services` runs the same queries continuously on landing directories.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import computed
from fraudlens.functions.clock import in_time_range
from fraudlens.models.scorecard import EXAMPLE_SCORECARD
from fraudlens.operators.alerts import (
    ALERT_THRESHOLD,
    FIELD_TITLES,
    parse_alert_documents,
)
from fraudlens.operators.delivery import accept_all
from fraudlens.operators.scoring import FRAUD_THRESHOLD, Predictor
from fraudlens.plans.activity import activity_bootstrap
from fraudlens.plans.inputs import LIVE_VERSION, resolve_model
from fraudlens.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_SCHEMA,
    DEMOGRAPHICS,
    RESPONSE_FIELDS,
)
from fraudlens.session import resolve_output_dir
from fraudlens.sources.backlog import Backlog
from fraudlens.sources.tables import read_table, table_path
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
)
from fraudlens.sources.versions import TableVersions
from fraudlens.streaming import live_tables
from fraudlens.streaming.consumer import AlertConsumer
from fraudlens.streaming.customers import CustomerStream, read_seed
from fraudlens.streaming.labels import LABEL_WINDOW_HOURS, LabelJoin
from fraudlens.streaming.rollout import RolloutScorer
from fraudlens.streaming.scoring import LiveScoringJob

BATCHES = 3
# Changes are listed first so that a change applies to a transaction with the same arrival time.
CUSTOMER_TABLES = ("demographic_changes", "transactions")


def stream_rolling_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain hourly buckets per customer and emit each transaction with its 24-hour, 7-day and 30-day aggregates."""
    out = resolve_output_dir(spark, out)
    backlog = _land_tables(spark, data_dir, out, batches, "transactions")
    return _run_customer_stream(
        CustomerStream(backlog.stream("transactions")),
        out,
        "live_activity",
        ACTIVITY_SCHEMA,
    )


def stream_bootstrapped_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream rolling activity with state seeded from historical buckets, so the first events have 30 days of history."""
    out = resolve_output_dir(spark, out)
    if not TableVersions(spark, f"{out}/activity_buckets").current():
        activity_bootstrap(spark, data_dir, out=out)
    seed = read_seed(spark, f"{out}/activity_buckets")
    backlog = _land_tables(spark, data_dir, out, batches, "transactions")
    return _run_customer_stream(
        CustomerStream(backlog.stream("transactions"), seed=seed),
        out,
        "seeded_activity",
        ACTIVITY_SCHEMA,
    )


def stream_enrich_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Enrich transactions from the demographic change stream, so each update applies from the next transaction on."""
    out = resolve_output_dir(spark, out)
    backlog = _land_tables(spark, data_dir, out, batches, *CUSTOMER_TABLES)
    customer_stream = _build_customer_stream(backlog, with_activity=False)
    extra_schema = ", ".join(
        ["change_seq bigint", *(f"{field} string" for field in DEMOGRAPHICS)]
    )
    return _run_customer_stream(
        customer_stream, out, "enriched_transactions", extra_schema
    )


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    threshold: float = FRAUD_THRESHOLD,
    emit_from: datetime | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Enrich each transaction with activity and demographics, score and log it, and enqueue it if flagged.

    Writes ``inference_log``, ``quarantine`` and ``alert_queue``, and returns the scored records.
    """
    model = resolve_model(spark, data_dir, models, model_version)
    job = LiveScoringJob(resolve_output_dir(spark, out))
    customer_stream = _build_customer_stream(
        _land_tables(spark, data_dir, job.path, batches, *CUSTOMER_TABLES)
    )
    job.start(
        customer_stream, model, threshold=threshold, emit_from=emit_from, interval=None
    ).awaitTermination()
    return job.scored_records(spark)


def stream_model_rollout(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    predictor: Predictor = EXAMPLE_SCORECARD,
    predictor_version: str = "v2",
    batches: int = BATCHES,
) -> DataFrame:
    """Run the live scoring job, applying the releases and rollbacks in ``model_deployments`` without a restart.

    ``predictor_version`` is served by the caller-supplied ``predictor``. Returns the response for every valid
    transaction, with status 503 where no model was deployed.
    """
    job = LiveScoringJob(resolve_output_dir(spark, out))
    models = models or table_path(data_dir, "model_nodes")
    scorer = RolloutScorer(
        table_path(data_dir, "model_deployments"),
        models,
        {predictor_version: predictor},
    )
    customer_stream = _build_customer_stream(
        _land_tables(spark, data_dir, job.path, batches, *CUSTOMER_TABLES)
    )
    job.start(customer_stream, scorer, interval=None).awaitTermination()
    response_columns = ("deployment_id", "status", *RESPONSE_FIELDS, "tx_count_30d")
    return (
        job.log.read(spark)
        .filter("status <> 422")
        .selectExpr("inference_id AS event_id", "customer_id", *response_columns)
    )


def replay_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    threshold: float = FRAUD_THRESHOLD,
    emit_from: datetime = datetime(2025, 5, 31),
    batches: int = BATCHES,
) -> DataFrame:
    """Cold-start live scoring by replaying both streams. Records before ``emit_from`` are not logged or enqueued."""
    scored_df = stream_fraud_scoring(
        spark,
        data_dir,
        out=out,
        models=models,
        model_version=model_version,
        threshold=threshold,
        emit_from=emit_from,
        batches=batches,
    )
    return scored_df.selectExpr(
        "event_id", "customer_id", *RESPONSE_FIELDS, *ACTIVITY_COLUMNS
    )


def stream_scoring_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    stop_at: datetime = datetime(2025, 5, 24),
    batches: int = 1,
) -> DataFrame:
    """Exercise checkpoint recovery: stop live scoring at ``stop_at``, resume it, then restart it with no new data.

    Returns the alert queue, with the number of the run that enqueued each message.
    """
    model = resolve_model(spark, data_dir, models, model_version)
    job = LiveScoringJob(resolve_output_dir(spark, out))
    backlog = Backlog(spark, f"{job.path}/backlog", batches)
    arrival_filters = {
        1: in_time_range("arrived_at", None, stop_at),
        2: in_time_range("arrived_at", stop_at, None),
        3: None,
    }
    for run_no, arrival_filter in arrival_filters.items():
        if arrival_filter:
            tables = {
                name: read_table(spark, data_dir, name).filter(arrival_filter)
                for name in CUSTOMER_TABLES
            }
            backlog.land(tables, f"run-{run_no}")
        job.start(
            _build_customer_stream(backlog), model, producer=str(run_no), interval=None
        ).awaitTermination()

    body_schema = f"customer_id string, subscription_type string, fraud_probability double, {ACTIVITY_SCHEMA}"
    return job.queue.read(spark).selectExpr(
        "bigint(message_id) AS event_id",
        "int(producer) AS run_no",
        f"inline(array(from_json(body, '{body_schema}')))",
    )


def stream_transactions_to_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    alert_threshold: float = ALERT_THRESHOLD,
    batches: int = BATCHES,
) -> DataFrame:
    """Run the pipeline end to end: the scoring job and the alert consumer, coupled only by the queue.

    Sends alerts to the dry-run receiver and returns the ones it accepted.
    """
    model = resolve_model(spark, data_dir, models, model_version)
    job = LiveScoringJob(resolve_output_dir(spark, out))
    customer_stream = _build_customer_stream(
        _land_tables(spark, data_dir, job.path, batches, *CUSTOMER_TABLES)
    )
    job.start(customer_stream, model, interval=None).awaitTermination()
    consumer = AlertConsumer(f"{job.path}/delivery", accept_all, alert_threshold)
    consumer.drain(job.queue.read_stream(spark), ["sent_at"])

    field_by_alias = {
        "amount_text": "transaction_value",
        "customer_text": "customer_id",
        "age_text": "age",
    }
    return parse_alert_documents(consumer.delivered(spark)).selectExpr(
        "bigint(message_id) AS event_id",
        "headline",
        "size(shown) AS field_count",
        *(
            f"try_element_at(shown, '{FIELD_TITLES[field]}') AS {alias}"
            for alias, field in field_by_alias.items()
        ),
    )


def stream_demographics_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the change stream into the ``customers`` table. A late-arriving change never overwrites a newer one."""
    return _refresh_live_table(
        live_tables.CUSTOMERS, spark, data_dir, resolve_output_dir(spark, out), batches
    )


def stream_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain hourly volume, flag rate and mean score per model version in ``prediction_metrics``."""
    return _refresh_live_table(
        live_tables.PREDICTION_METRICS,
        spark,
        data_dir,
        resolve_output_dir(spark, out),
        batches,
    )


def stream_endpoint_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the scoring service's per-minute call counts, error counts and latency in ``endpoint_metrics``."""
    return _refresh_live_table(
        live_tables.ENDPOINT_METRICS,
        spark,
        data_dir,
        resolve_output_dir(spark, out),
        batches,
    )


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    hours: int = LABEL_WINDOW_HOURS,
    batches: int = BATCHES,
) -> DataFrame:
    """Join ground-truth labels to scores as they are confirmed, appending each match once to ``label_matches``."""
    job = LabelJoin(resolve_output_dir(spark, out), hours)
    backlog = _land_tables(
        spark, data_dir, job.path, batches, "inference_log", "ground_truth"
    )
    job.start(
        backlog.stream("inference_log"), backlog.stream("ground_truth"), None
    ).awaitTermination()
    return job.matches.read(spark).drop(*DAY_PARTITION_COLUMNS)


def _land_tables(
    spark: SparkSession, data_dir: str, out: str, batches: int, *table_names: str
) -> Backlog:
    """Land tables from ``data_dir``. Landing another data directory under the same ``out`` continues the stream."""
    backlog = Backlog(spark, f"{out}/backlog/{'-'.join(table_names)}", batches)
    return backlog.land(
        {name: read_table(spark, data_dir, name) for name in table_names}, str(data_dir)
    )


def _build_customer_stream(
    backlog: Backlog, with_activity: bool = True
) -> CustomerStream:
    transactions_df = backlog.stream("transactions")
    changes_df = backlog.stream("demographic_changes")
    return CustomerStream(transactions_df, changes_df, with_activity=with_activity)


def _run_customer_stream(
    customer_stream: CustomerStream, out: str, table_name: str, extra_schema: str
) -> DataFrame:
    schema = (
        f"event_id bigint, arrived_at timestamp, customer_id string, {extra_schema}"
    )
    table = TimePartitionedTable(
        f"{out}/{table_name}", schema, "event_id", "arrived_at", DAY_PARTITION_COLUMNS
    )

    def write_batch(batch_df: DataFrame, bounds: RecordBounds) -> None:
        with computed(batch_df):
            table.append(batch_df, bounds)

    customer_stream.start(
        write_batch, f"{out}/checkpoints/{table_name}", None
    ).awaitTermination()
    return table.read(customer_stream.transactions.sparkSession).drop(
        "arrived_at", *DAY_PARTITION_COLUMNS
    )


def _refresh_live_table(
    live_table: live_tables.LiveTable,
    spark: SparkSession,
    data_dir: str,
    out: str,
    batches: int,
) -> DataFrame:
    live_table.start(
        _land_tables(spark, data_dir, out, batches, live_table.source).stream(
            live_table.source
        ),
        out,
        None,
    ).awaitTermination()
    return live_table.table(spark, out).read(spark)
