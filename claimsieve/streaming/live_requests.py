"""Streaming jobs that validate and score incoming requests."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import requests
from claimsieve.parallel import run_concurrently
from claimsieve.plans.scoring import serving_model
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import (
    materialize,
    output_folder,
    read_json_document,
    write_json_document,
)
from claimsieve.sources.tables import repartition_if_small, read_stream
from claimsieve.streaming.micro_batches import (
    DeliveryLog,
    append_batch,
    read_or_empty,
    run_stream,
)

PREDICTION_SCHEMA = (
    "request_id bigint, received_at timestamp, is_fraud int, fraud_probability double, "
    "confidence double, risk_level string"
)
REJECTION_SCHEMA = "request_id bigint, endpoint string, received_at timestamp, reason string, invalid_count int"


def _route_requests(
    stream_df: DataFrame,
    route: Callable[[DataFrame], Mapping[str, DataFrame]],
    folder: str,
    settings: Settings,
) -> None:
    """Deduplicate and validate requests, then append each DataFrame returned by ``route`` to its named table."""
    delivery_log = DeliveryLog(f"{folder}/delivered", "request_id", "received_at")

    def validate_and_append(new_df: DataFrame, batch_id: int) -> None:
        tables = route(
            materialize(
                requests.validate_requests(
                    repartition_if_small(new_df), settings.limits
                )
            )
        )
        append_tasks = [
            partial(append_batch, df, f"{folder}/{name}", batch_id)
            for name, df in tables.items()
        ]
        run_concurrently(new_df.sparkSession, append_tasks)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = delivery_log.unseen(batch_df, batch_id)
        tasks = [
            partial(func, new_df, batch_id)
            for func in (validate_and_append, delivery_log.record)
        ]
        run_concurrently(batch_df.sparkSession, tasks)

    run_stream(stream_df, process_batch, folder, settings.streams)


def _read_request_stream(
    spark: SparkSession, data_dir: str, settings: Settings, *endpoints: str
) -> DataFrame:
    stream_df = read_stream(
        spark, data_dir, "claim_requests", settings.streams.batch_bytes
    )
    return requests.filter_by_endpoint(stream_df, *endpoints)


def stream_rejected_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split incoming requests into accepted and rejected, and return all rejections so far.

    Appends to the ``accepted`` and ``rejected`` tables under ``live_routing``.
    """
    folder = f"{output_folder(spark, out_dir)}/live_routing"

    def route(validated_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "accepted": requests.filter_accepted(validated_df).drop(
                "invalid_indexes", "status", "too_large"
            ),
            "rejected": requests.filter_rejected(validated_df),
        }

    _route_requests(
        _read_request_stream(spark, data_dir, settings), route, folder, settings
    )
    return read_or_empty(spark, f"{folder}/rejected", REJECTION_SCHEMA)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming single-claim requests with the saved model, and return all predictions so far.

    Appends to ``predictions`` (including the raw request body) and ``rejected`` under ``live_scoring``. A
    resumed stream stays pinned to its model version unless ``model_path`` overrides it.
    """
    folder = f"{output_folder(spark, out_dir)}/live_scoring"
    model_path = model_path or read_json_document(spark, f"{folder}/model.json")
    model = serving_model(spark, data_dir, out_dir, settings, model_path)
    write_json_document(spark, f"{folder}/model.json", model.version)

    def route(validated_df: DataFrame) -> dict[str, DataFrame]:
        claims_df = requests.explode_claims(
            requests.filter_accepted(validated_df), "received_at", "body"
        )
        return {
            "predictions": model.verdicts(
                claims_df.drop("claim_index", "failures"), settings.risk
            ),
            "rejected": requests.filter_rejected(validated_df),
        }

    _route_requests(
        _read_request_stream(spark, data_dir, settings, requests.SINGLE_ENDPOINT),
        route,
        folder,
        settings,
    )
    return read_or_empty(spark, f"{folder}/predictions", PREDICTION_SCHEMA)
