"""Label encoding for categorical features of any cardinality."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, from_json, lit, try_element_at

from claimsieve.operators.lookups import ROW_BYTES, look_up
from claimsieve.operators.ordering import running_totals
from claimsieve.operators.wide_rows import value_counts
from claimsieve.sources.storage import (
    materialize,
    publishing,
    require_manifest,
    require_row_count,
    write_table,
)
from claimsieve.sources.versions import current_version

# Placeholder category for null values.
MISSING_CATEGORY = "nan"
CODES_SCHEMA = "feature string, category string, code int"

# Features within these limits on category count and length are encoded with a map literal, avoiding a join.
MAX_INLINE_CATEGORIES = 48
MAX_INLINE_BYTES = 256


@dataclass(frozen=True)
class CategoryCodes:
    """A mapping from each category to its zero-based index within its feature, in code point order.

    The cardinality of free text grows with the data, so the codes are stored in a table rather than in memory.
    """

    features: tuple[str, ...]
    table: DataFrame

    @classmethod
    def fit(cls, claims: DataFrame, features: Sequence[str]) -> "CategoryCodes":
        counts = value_counts(
            claims.fillna(MISSING_CATEGORY, list(features)), features, "string"
        )
        categories = counts.selectExpr(
            "column_name AS feature", "value AS category", "1 AS categories"
        )
        codes = running_totals(
            categories,
            group_by=["feature"],
            order_by=["category"],
            measures=["categories"],
        ).selectExpr("feature", "category", "int(running_categories - 1) AS code")
        return cls(tuple(features), materialize(codes))

    @cached_property
    def _vocabularies(self) -> dict[str, Row]:
        """Each feature's vocabulary size in ``rows`` and ``bytes``, plus its ``categories`` if they can be inlined."""
        can_inline = f"code < {MAX_INLINE_CATEGORIES} AND octet_length(category) <= {MAX_INLINE_BYTES}"
        categories_sql = f"sort_array(collect_list(IF({can_inline}, category, NULL)))"
        stats = self.table.groupBy("feature").agg(
            expr("count(*) AS rows"),
            expr(f"sum(octet_length(category) + {ROW_BYTES}L) AS bytes"),
            expr(f"IF(every({can_inline}), {categories_sql}, NULL) AS categories"),
        )
        stats_by_feature = {row.feature: row for row in stats.collect()}
        return {
            name: stats_by_feature.get(name, Row(rows=0, bytes=0, categories=[]))
            for name in self.features
        }

    @property
    def row_count(self) -> int:
        return sum(vocabulary.rows for vocabulary in self._vocabularies.values())

    def encode(
        self, claims: DataFrame, unseen_count_col: str | None = None
    ) -> DataFrame:
        """Replace each feature value with its code, defaulting to 0 for unseen categories.

        If ``unseen_count_col`` is given, add a column of that name counting each row's unseen categories.
        """
        joined = claims.fillna(MISSING_CATEGORY, list(self.features))
        inline_exprs = {}
        for name, vocabulary in self._vocabularies.items():
            if vocabulary.categories is None:
                codes = self.table.filter(f"feature = '{name}'").selectExpr(
                    f"category AS {name}", f"code AS _code_{name}"
                )
                joined = look_up(joined, codes, name, vocabulary.bytes)
            else:
                code_by_category = {
                    category: code
                    for code, category in enumerate(vocabulary.categories)
                }
                code_map = from_json(
                    lit(json.dumps(code_by_category)), "map<string, int>"
                )
                inline_exprs[f"_code_{name}"] = try_element_at(code_map, name)

        select_exprs = [
            f"coalesce(_code_{name}, 0) AS {name}" if name in self.features else name
            for name in claims.columns
        ]
        if unseen_count_col:
            unseen_count_sql = " + ".join(
                f"int(_code_{name} IS NULL)" for name in self.features
            )
            select_exprs.append(f"{unseen_count_sql} AS {unseen_count_col}")
        return joined.withColumns(inline_exprs).selectExpr(*select_exprs)

    def save(self, path: str) -> None:
        with publishing(self.table.sparkSession, path) as manifest:
            write_table(self.table, f"{path}/codes")
            manifest.update(features=self.features, row_count=self.row_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        path = current_version(spark, path)
        manifest = require_manifest(spark, path)
        codes = cls(
            tuple(manifest["features"]),
            spark.read.schema(CODES_SCHEMA).parquet(f"{path}/codes"),
        )
        require_row_count(f"{path}/codes", codes.row_count, manifest["row_count"])
        return codes
