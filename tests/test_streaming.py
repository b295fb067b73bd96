"""Test that streaming jobs produce the same result regardless of arrival order, duplicates or restarts."""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsieve.settings import DEFAULTS
from claimsieve.sources.storage import create_local_df
from claimsieve.streaming import live_requests, live_scores, micro_batches, queue_state
from claimsieve.streaming.queue_state import CurrentScores
from tests.comparing import assert_matches_definition, read_parquet_output
from tests.tables import NOON, make_edge_case_tables, write_file, write_tables

ONE_FILE_PER_BATCH = DEFAULTS.updated({"streams": {"batch_bytes": 1}})


def write_stream_file(folder: Path, table: str, file_index: int, rows: list) -> None:
    write_file(
        folder / f"{table}.parquet" / f"delivery-{file_index}.parquet", table, rows
    )


def stopping_after_second_batch(stream, handle, folder, settings) -> None:
    """Run a stream that fails after the second micro-batch is written but before it is committed."""

    def process_batch_with_failure(batch_df, batch_id: int) -> None:
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped for the test")

    micro_batches.run_stream(stream, process_batch_with_failure, folder, settings)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live_requests.stream_rejected_requests, "claim_requests"),
        (live_scores.stream_hourly_score_summary, "score_updates"),
        (live_scores.stream_investigation_queue, "score_updates"),
    ],
)
def test_stream_handles_out_of_order_rows_duplicates_and_restarts(
    spark, odd_dir, tmp_path, out_dir, monkeypatch, job, table
):
    tables = make_edge_case_tables()
    rows = tables[table]
    random.Random(8).shuffle(rows)
    data_dir = write_tables(
        tmp_path, claims=tables["claims"], claim_scores=tables["claim_scores"]
    )
    write_stream_file(tmp_path, table, 0, rows[0::3])
    write_stream_file(tmp_path, table, 1, rows[1::3] + rows[:30])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(f"{job.__module__}.run_stream", stopping_after_second_batch)
        job(spark, data_dir, out_dir=out_dir, settings=ONE_FILE_PER_BATCH)

    write_stream_file(tmp_path, table, 2, rows[2::3] + rows[30:90])
    result_df = job(spark, data_dir, out_dir=out_dir, settings=ONE_FILE_PER_BATCH)
    assert_matches_definition(result_df.toArrow(), job.__name__, odd_dir)
    assert_matches_definition(
        job(spark, data_dir, out_dir=out_dir).toArrow(), job.__name__, odd_dir
    )
    if table == "claim_requests":
        routed_ids = [
            read_parquet_output(f"{out_dir}/live_routing/{name}")["request_id"]
            for name in ("accepted", "rejected")
        ]
        assert sorted(routed_ids[0].to_pylist() + routed_ids[1].to_pylist()) == sorted(
            {row[0] for row in rows}
        )


def test_queue_applies_score_decreases_and_ignores_stale_updates(
    spark, tmp_path, out_dir
):
    claims = [
        (claim_id, 1, "Hub", "TV", NOON.date(), NOON.date(), Decimal(10), None)
        for claim_id in "abc"
    ]
    scores = [("a", Decimal("0.9")), ("b", Decimal("0.8")), ("c", Decimal("0.1"))]
    data_dir = write_tables(tmp_path, claims=claims, claim_scores=scores)
    (tmp_path / "score_updates.parquet").mkdir()
    top_two_settings = ONE_FILE_PER_BATCH.updated({"ledger": {"top_k": 2}})

    def refresh_queue() -> list[str]:
        queue_df = live_scores.stream_investigation_queue(
            spark, data_dir, out_dir=out_dir, settings=top_two_settings
        )
        return [
            row.claim_id for row in queue_df.orderBy("investigation_rank").collect()
        ]

    assert refresh_queue() == ["a", "b"]
    write_stream_file(tmp_path, "score_updates", 0, [(1, "a", Decimal(0), NOON)])
    assert refresh_queue() == ["b", "c"]
    write_stream_file(
        tmp_path, "score_updates", 1, [(2, "a", Decimal(1), NOON.replace(year=2020))]
    )
    assert refresh_queue() == ["b", "c"]


def test_queue_updates_incrementally_and_rebuilds_when_reserve_is_exhausted(
    spark, tmp_path, out_dir, monkeypatch
):
    ids = [f"C{i:04d}" for i in range(5000)]
    claims = [
        (
            key,
            1,
            "Hub",
            "TV",
            NOON.date(),
            NOON.date(),
            Decimal(1 + int(key[-1]) % 3),
            None,
        )
        for key in ids
    ]
    scores = [(key, Decimal(900 - i // 50) / 1000) for i, key in enumerate(ids)]
    data_dir = write_tables(tmp_path, claims=claims, claim_scores=scores)
    full_rebuilds = []
    original_flagged = CurrentScores.flagged
    monkeypatch.setattr(
        CurrentScores,
        "flagged",
        lambda self: full_rebuilds.append(self) or original_flagged(self),
    )

    def rescore(file_index: int, keys: list[str], score: str) -> int:
        """Resume the stream with a new update file and return the number of score rows written."""
        state_dir = Path(out_dir, "live_queue", "current_scores")
        existing_files = set(state_dir.rglob("*.parquet"))
        updates = [
            (10_000 * file_index + i, key, Decimal(score), NOON)
            for i, key in enumerate(keys)
        ]
        write_stream_file(tmp_path, "score_updates", file_index, updates)
        queue_df = live_scores.stream_investigation_queue(
            spark, data_dir, out_dir=out_dir
        )
        assert_matches_definition(
            queue_df.toArrow(), "stream_investigation_queue", data_dir
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(state_dir.rglob("*.parquet")) - existing_files
        )

    rescore(0, ids[:1], "0")
    assert rescore(1, ids[-1:], "1") == 2
    assert len(full_rebuilds) == 1
    rescore(2, ids[: 500 * queue_state.RESERVE_FACTOR - 100], "0.001")
    assert len(full_rebuilds) == 2
    rescore(3, [ids[7], "unknown"], "0.95")
    assert len(full_rebuilds) == 2
    current_scores = (
        CurrentScores(spark, f"{out_dir}/live_queue/current_scores").read().collect()
    )
    assert sorted(row.claim_id for row in current_scores) == [*ids, "unknown"]
    assert len(list(Path(out_dir, "live_queue", "reserve").iterdir())) == 2


def test_delivery_log_compacts_files_and_detects_late_duplicates(spark, tmp_path):
    log = micro_batches.DeliveryLog(str(tmp_path), "id", "sent_at")

    def make_batch(*ids: int):
        return create_local_df(
            spark,
            [(n, NOON + timedelta(hours=n)) for n in ids],
            "id bigint, sent_at timestamp",
        )

    for batch_id in range(50):
        log.record(make_batch(batch_id), batch_id)
    log.record(make_batch(49), 49)
    assert [
        row.id for row in log.unseen(make_batch(0, 31, 49, 50, 50), 50).collect()
    ] == [50]
    assert [
        row.id for row in log.possible_originals(make_batch(0, 50), 50).collect()
    ] == [0]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(log.possible_originals(make_batch(0), 50).inputFiles())
        <= (50).bit_count() * num_partitions
    )
    assert len(list(tmp_path.iterdir())) == (50).bit_length()
