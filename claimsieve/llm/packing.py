"""Best-fit packing of documents into training sequences of several permitted lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, posexplode

from claimsieve.llm.staging import Corpus, random_bucket, store

PLACEMENT_SCHEMA = "doc_id bigint, piece int, token_start bigint, n_tokens bigint, sequence_id bigint, capacity int, offset int"


def sequence_costs(
    lengths: Iterable[int], overhead: float = 64, model_width: int = 4096
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in units of one token's dense-layer cost.

    The fixed ``overhead`` favours long sequences, while the quadratic attention cost favours short ones.
    """
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_sequences(
    doc_lengths: DataFrame, costs: Mapping[int, float], group_size: int = 4096
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences whose lengths are keys of ``costs``.

    Only documents over the maximum length are split, into full-length pieces and a remainder. Each output
    row places the ``n_tokens`` tokens of a ``piece``, starting at ``token_start`` in its document, at ``offset``
    in sequence ``sequence_id`` of length ``capacity``. Pieces are hashed into groups of about ``group_size``
    that ``best_fit_decreasing`` packs independently, so the result is deterministic for the same input rows.

    Rows with null or duplicate ids are treated as ordinary documents, and ties in piece length go to the
    lower id. A document whose length is null or below 1 yields one row with 0 tokens and no sequence. Other
    columns are ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive."
        )
    max_length, costs = max(costs), dict(costs)
    token_count = greatest(col("n_tokens").cast("long"), lit(0))
    docs = Corpus.of(
        store(
            doc_lengths.select(col("doc_id").cast("long"), token_count.alias("tokens"))
        )
    )
    pieces = (
        docs.select("doc_id", "tokens")
        .select(
            "*",
            posexplode(
                expr(f"sequence(0, greatest(tokens - 1, 0), {max_length})")
            ).alias("piece", "start"),
        )
        .selectExpr(
            "key",
            "doc_id",
            "piece",
            "start AS token_start",
            f"least(tokens - start, {max_length}) AS n_tokens",
        )
    )
    non_empty = pieces.filter("n_tokens > 0")
    empty = pieces.filter("n_tokens = 0").drop("key")
    n_groups = max(ceil(non_empty.count() / group_size), 1)

    def pack_group(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("n_tokens", "descending"), ("key", "ascending"), ("piece", "ascending")]
        )
        bins, offsets, capacities = map(
            np.array, best_fit_decreasing(rows["n_tokens"].to_pylist(), costs)
        )
        return (
            rows.select(["doc_id", "piece", "token_start", "n_tokens"])
            .append_column(
                "sequence_id", pa.array(bins * n_groups + group_key[0].as_py())
            )
            .append_column("capacity", pa.array(capacities[bins], pa.int32()))
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    grouped = non_empty.withColumn(
        "group", random_bucket(n_groups, "key", "piece")
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, PLACEMENT_SCHEMA).unionByName(
        empty, allowMissingColumns=True
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's capacity, for ``sizes`` sorted in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none fits,
    a new bin is opened with the capacity that has the lowest cost per remaining token it could hold.
    Finally, each bin is resized to the cheapest capacity that fits its contents.
    """

    def find_cheapest_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (capacity for capacity in costs if capacity >= min_capacity)
        return min(
            candidates,
            key=lambda capacity: (
                costs[capacity] / min(capacity, available_tokens),
                capacity,
            ),
        )

    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = find_cheapest_capacity(size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, [find_cheapest_capacity(load, load) for load in loads]
