"""Duplicate detection results, exposed as per-row group assignments or as deduplicated documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, explode, lit, sequence, struct

from skillweave.llm.corpus import row_key
from skillweave.llm.key_join import join_on_row_key
from skillweave.operators.ranking import first_per_key
from skillweave.storage.scratch import materialize_measured


@dataclass(frozen=True)
class DuplicateGroups:
    """The duplicate groups in ``docs`` and the canonical row to keep from each.

    ``members`` has one row per ``row_key``, with the key of its group's canonical row (``leader``), the number of
    rows that share the ``row_key`` (``repeats``), and any algorithm-specific columns.
    """

    docs: DataFrame
    members: DataFrame

    def per_row(self) -> DataFrame:
        """Return ``doc_id``, the canonical ``keep_id``, algorithm-specific columns and ``kept`` for each input row.

        Exactly one row per group is marked as kept, even if the canonical row occurs more than once.
        """
        exploded = self.members.withColumn(
            "repeats", explode(sequence(lit(1), "repeats"))
        )
        id_exprs = ["row_key.doc_id AS doc_id", "leader.doc_id AS keep_id"]
        return exploded.selectExpr(
            *id_exprs,
            "* EXCEPT (leader, repeats)",
            "row_key = leader AND repeats = 1 AS kept"
        )

    def survivors(self) -> DataFrame:
        """Return ``docs`` deduplicated to one row per group, with all original columns."""
        duplicate_keys, counts = materialize_measured(
            self.members.filter("row_key != leader OR repeats > 1").selectExpr(
                "row_key", "row_key = leader AS leads"
            ),
            keys=count("*"),
            leaders=count_if("leads"),
        )
        keyed_docs = self.docs.select(row_key(), struct("*").alias("row"))
        deduplicated = join_on_row_key(
            keyed_docs, duplicate_keys, counts["keys"], "left_anti"
        )
        if counts["leaders"]:
            repeated = join_on_row_key(
                keyed_docs,
                duplicate_keys.filter("leads"),
                counts["leaders"],
                "left_semi",
            )
            deduplicated = deduplicated.union(
                first_per_key(repeated, ["row_key"], ["xxhash64(to_json(row))"])
            )
        return deduplicated.select("row.*")
