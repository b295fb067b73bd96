"""Streaming jobs that incrementally refresh reports from score updates."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import investigations, score_feed
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import exists, materialize, output_folder, write_table
from claimsieve.sources.tables import read_stream, read_table
from claimsieve.sources.versions import DoubleBufferedTable
from claimsieve.streaming.micro_batches import DeliveryLog, read_or_empty, run_stream
from claimsieve.streaming.queue_state import CurrentScores, TopClaimsBuffer

SUMMARY_SCHEMA = (
    "hour_start timestamp, total_scores bigint, fraud_detected bigint, high_risk_scores bigint, "
    "avg_score decimal(5,4)"
)
QUEUE_COLUMNS = (
    "claim_id",
    "claim_amount",
    "fraud_score",
    "risk_category",
    "investigation_rank",
)


def stream_hourly_score_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate deduplicated score updates by UTC hour, counting late updates in their event-time hour.

    Maintains the ``summary`` table under ``live_hourly``, with one row per hour.
    """
    folder = f"{output_folder(spark, out_dir)}/live_hourly"
    delivery_log = DeliveryLog(f"{folder}/delivered", "update_id", "scored_at")
    totals_table = DoubleBufferedTable(spark, f"{folder}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = delivery_log.unseen(batch_df, batch_id)

        def refresh_summary() -> None:
            counts_df = score_feed.hourly_counts(new_df, settings.risk)
            if previous := totals_table.latest(before=batch_id):
                counts_df = score_feed.merge_hourly_counts(
                    counts_df.unionByName(previous.rows)
                )
            totals_df = totals_table.write(counts_df, batch_id)
            write_table(score_feed.hourly_summary(totals_df), f"{folder}/summary")

        run_concurrently(
            batch_df.sparkSession,
            [refresh_summary, lambda: delivery_log.record(new_df, batch_id)],
        )

    updates_df = read_stream(
        spark, data_dir, "score_updates", settings.streams.batch_bytes
    )
    run_stream(
        updates_df.drop("claim_id").dropna(), process_batch, folder, settings.streams
    )
    return read_or_empty(spark, f"{folder}/summary", SUMMARY_SCHEMA)


def stream_investigation_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the queue of highest-risk claims from the score feed.

    Under ``live_queue``, ``queue`` holds the ranking, and ``CurrentScores`` reads ``current_scores`` as one
    row per claim. The cost of a batch is roughly proportional to its size: it looks up only the updated
    claims and merges them into a ``TopClaimsBuffer``.
    """
    folder = f"{output_folder(spark, out_dir)}/live_queue"
    scores = CurrentScores(spark, f"{folder}/current_scores")
    scores.begin_with(
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "claim_scores"),
    )
    buffer = TopClaimsBuffer(
        DoubleBufferedTable(spark, f"{folder}/reserve"), settings.ledger.top_k
    )

    def publish_queue(candidates_df: DataFrame) -> None:
        queue_df = investigations.investigation_queue(candidates_df, settings)
        write_table(queue_df.select(*QUEUE_COLUMNS), f"{folder}/queue")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = scores.apply(
            materialize(score_feed.latest_updates(batch_df)), batch_id
        )
        publish_queue(buffer.update(changed_df, batch_id, scores.flagged))

    updates_df = read_stream(
        spark, data_dir, "score_updates", settings.streams.batch_bytes
    )
    run_stream(updates_df, process_batch, folder, settings.streams)
    if not exists(spark, f"{folder}/queue"):
        publish_queue(scores.flagged())
    return spark.read.parquet(f"{folder}/queue")
