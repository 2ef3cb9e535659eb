"""Numeric surrogate keys for string ids, which make shuffled rows several times smaller."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from skillweave.frames import union_all
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize


@dataclass(frozen=True)
class SurrogateKeyMap:
    """A mapping from each ``id`` to a unique surrogate key, ``number``.

    The keys preserve sort order and nulls, so joins, grouping and tie-breaking behave as they would on the ids.
    They are neither consecutive nor stable across runs, so results must depend only on their order.
    """

    table: DataFrame

    @classmethod
    def of(cls, *id_dfs: DataFrame) -> Self:
        """Build a mapping from the distinct non-null values of the given single-column DataFrames."""
        sorted_ids = (
            union_all(df.toDF("id") for df in id_dfs).dropna().distinct().orderBy("id")
        )
        return cls(
            materialize(sorted_ids.withColumn("number", monotonically_increasing_id()))
        )

    def encode(self, df: DataFrame, column: str, how: str = "left") -> DataFrame:
        """Replace the ids in ``column`` with surrogate keys. An ``inner`` join drops rows with unmapped ids."""
        return _replace_values(df, column, self.table.select("id", "number"), how)

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the surrogate keys in ``column`` with the original ids."""
        return _replace_values(df, column, self.table.select("number", "id"), "left")


def _replace_values(
    df: DataFrame, column: str, replacements: DataFrame, how: str
) -> DataFrame:
    joined = lookup_join(df, replacements.toDF(column, "_replacement"), column, how)
    return joined.withColumn(column, col("_replacement")).select(*df.columns)
