import random
from collections import defaultdict

from pyspark.sql.functions import lit

from claimsieve.llm import jobs, packing
from claimsieve.sources.storage import create_local_df

COSTS = {4: 5, 8: 8, 16: 20}
LENGTH_SCHEMA = "doc_id bigint, n_tokens bigint"


def assert_tightly_packed(placements: list, costs: dict) -> float:
    """Assert that chunks are contiguous in the cheapest sequence that fits them; return the fill ratio."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        used_tokens = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == used_tokens
            used_tokens += row.n_tokens
        assert {row.capacity for row in rows} == {
            min((size for size in costs if size >= used_tokens), key=costs.get)
        }
    return sum(row.n_tokens for row in placements) / sum(
        rows[0].capacity for rows in sequences.values()
    )


def test_best_fit_decreasing_matches_worked_example():
    # 11 needs the largest bin, and 6 opens the bin with the lowest cost per token. 4 and 2 fill the
    # best-fitting gaps. 3 fits in neither bin, so it goes in the smallest bin size.
    assert packing.best_fit_decreasing([11, 6, 4, 3, 2], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 11, 0, 6],
        [16, 8, 4],
    )


def test_underfilled_bins_are_downsized():
    assert packing.best_fit_decreasing([6, 6], {6: 7, 10: 10}) == (
        [0, 1],
        [0, 0],
        [6, 6],
    )


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    lengths = {
        doc_id: int(rng.lognormvariate(6, 1.3)) + 1 for doc_id in range(3000)
    } | {-1: 8192, -2: 1_000_000}
    costs = packing.sequence_costs(jobs.SEQUENCE_LENGTHS)
    lengths_df = create_local_df(spark, lengths.items(), LENGTH_SCHEMA)
    placements = sorted(
        packing.pack_sequences(lengths_df, costs, group_size=1000).collect()
    )
    packed_tokens = defaultdict(int)
    for row in placements:
        assert row.token_start == packed_tokens[row.doc_id] == 8192 * row.piece
        packed_tokens[row.doc_id] += row.n_tokens
    assert packed_tokens == lengths
    assert assert_tightly_packed(placements, costs) > 0.99
    assert len({row.capacity for row in placements}) > 2
    assert (
        sorted(
            packing.pack_sequences(
                lengths_df.repartition(7), costs, group_size=1000
            ).collect()
        )
        == placements
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, 3), (1, 3), (None, 2), (2, None), (3, 0), (4, -5)]
    lengths_df = create_local_df(spark, rows, LENGTH_SCHEMA).withColumns(
        {"piece": lit(9), "key": lit(9)}
    )
    placements = packing.pack_sequences(lengths_df, COSTS).collect()
    unassigned = [
        (row.doc_id, row.n_tokens) for row in placements if row.sequence_id is None
    ]
    assert sorted(unassigned) == [(2, 0), (3, 0), (4, 0)]
    assert (
        assert_tightly_packed([row for row in placements if row.n_tokens], COSTS) == 1
    )
    assert packing.pack_sequences(lengths_df.limit(0), COSTS).count() == 0


def test_job_packs_every_sample_document(spark, small_dir):
    placements = jobs.packed_sequences(spark, small_dir).collect()
    assert (
        len({row.doc_id for row in placements})
        == jobs.read_table(spark, small_dir, "documents").count()
    )
    assert (
        assert_tightly_packed(placements, packing.sequence_costs(jobs.SEQUENCE_LENGTHS))
        > 0.95
    )
