"""State persisted between micro-batches for the streaming investigation queue."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimsieve.operators.investigations import investigation_sort_order
from claimsieve.operators.ledger import valid_claims
from claimsieve.operators.score_feed import latest_updates
from claimsieve.sources.storage import (
    materialize,
    publishing,
    read_json_document,
    read_manifest,
    write_json_document,
    write_table,
)
from claimsieve.sources.tables import SCHEMAS
from claimsieve.sources.versions import DoubleBufferedTable
from claimsieve.streaming.micro_batches import LevelledLog

# For batches with at most this many claims, push the IDs down as an IN filter to enable data skipping.
LISTED_CLAIMS = 1000
# Capacity of the top claims buffer, as a multiple of the queue size.
RESERVE_FACTOR = 4

_IS_FLAGGED = "fraud_score > 0 AND claim_amount IS NOT NULL"


@dataclass(frozen=True)
class CurrentScores:
    """Current score per claim, stored as an immutable ``base`` snapshot plus a ``changes`` log."""

    spark: SparkSession
    folder: str

    @property
    def _changes(self) -> LevelledLog:
        return LevelledLog(
            f"{self.folder}/changes", SCHEMAS["score_updates"], ["claim_id"]
        )

    def _base(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/base/rows")

    def begin_with(self, claims_df: DataFrame, scores_df: DataFrame) -> None:
        """Write the base snapshot of scores and valid claims' amounts, sorted by ID, unless it already exists."""
        if not read_manifest(self.spark, f"{self.folder}/base"):
            base_df = scores_df.join(
                valid_claims(claims_df).select("claim_id", "claim_amount"),
                "claim_id",
                "full",
            )
            with publishing(self.spark, f"{self.folder}/base"):
                write_table(base_df.orderBy("claim_id"), f"{self.folder}/base/rows")

    def read(self) -> DataFrame:
        """Return one row per claim with ``score``, ``scored_at`` (if updated) and ``claim_amount`` (if valid)."""
        n_batches = read_json_document(self.spark, f"{self.folder}/_batches.json") or 0
        updates_df = latest_updates(
            self._changes.before(self.spark, n_batches)
        ).withColumnRenamed("score", "new_score")
        merged_df = self._base().join(updates_df, "claim_id", "full")
        return merged_df.selectExpr(
            "claim_id",
            "coalesce(new_score, score) AS score",
            "scored_at",
            "claim_amount",
        )

    def flagged(self) -> DataFrame:
        return (
            self.read()
            .selectExpr("claim_id", "claim_amount", "score AS fraud_score")
            .filter(_IS_FLAGGED)
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a materialized batch with one update per claim, and return those claims' amounts and current scores."""
        self._changes.add(updates_df, batch_id, compact=latest_updates)
        write_json_document(self.spark, f"{self.folder}/_batches.json", batch_id + 1)
        claim_ids = [
            row.claim_id
            for row in updates_df.select("claim_id").take(LISTED_CLAIMS + 1)
        ]

        def filter_updated_claims(df: DataFrame) -> DataFrame:
            if len(claim_ids) > LISTED_CLAIMS:
                return df.join(updates_df.select("claim_id"), "claim_id", "semi")
            return df.filter(col("claim_id").isin(claim_ids))

        latest_df = latest_updates(
            filter_updated_claims(self._changes.before(self.spark, batch_id + 1))
        )
        joined_df = latest_df.join(
            filter_updated_claims(self._base().drop("score")), "claim_id"
        )
        return joined_df.selectExpr("claim_id", "claim_amount", "score AS fraud_score")


@dataclass(frozen=True)
class TopClaimsBuffer:
    """A buffer of exactly the flagged claims ranked at or above a stored cutoff, or all of them if none is set.

    An update can only move its own claim across the cutoff, so the full ledger is re-ranked only
    when fewer than ``needed`` claims remain within the cutoff.
    """

    table: DoubleBufferedTable
    needed: int

    def update(
        self,
        changed_df: DataFrame,
        batch_id: int,
        load_flagged: Callable[[], DataFrame],
    ) -> DataFrame:
        """Merge the current scores in ``changed_df`` into the buffer and return its contents."""
        if previous := self.table.latest(before=batch_id):
            changed_df = materialize(changed_df)
            cutoff = previous.notes["cut_off"]
            upserts_df = changed_df.filter(_IS_FLAGGED).filter(
                _is_within_cutoff(cutoff)
            )
            df, cutoff = self._trim(
                previous.rows.join(changed_df, "claim_id", "anti").unionByName(
                    upserts_df
                ),
                cutoff,
            )
            if cutoff is None or df.count() >= self.needed:
                return self.table.write(df, batch_id, cut_off=cutoff)
        df, cutoff = self._trim(load_flagged(), None)
        return self.table.write(df, batch_id, cut_off=cutoff)

    def _trim(
        self, df: DataFrame, cutoff: list[str] | None
    ) -> tuple[DataFrame, list[str] | None]:
        """Return the top rows up to capacity and the cutoff. If the buffer is full, its last row is the new cutoff."""
        capacity = RESERVE_FACTOR * self.needed
        top_df = materialize(df.orderBy(*investigation_sort_order()).limit(capacity))
        last = (
            top_df.orderBy(*investigation_sort_order())
            .offset(max(capacity - 1, 0))
            .first()
        )
        return top_df, (
            [str(last.fraud_score), str(last.claim_amount), last.claim_id]
            if last
            else cutoff
        )


def _is_within_cutoff(cutoff: list[str] | None) -> Column:
    if cutoff is None:
        return lit(True)
    score = col("fraud_score") - Decimal(cutoff[0])
    amount = col("claim_amount") - Decimal(cutoff[1])
    return (
        when(score != 0, score > 0)
        .when(amount != 0, amount > 0)
        .otherwise(col("claim_id") <= cutoff[2])
    )
