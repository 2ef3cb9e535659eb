"""Mix sources to target weights using Poisson sampling with replacement.

A source's repetition rate is its target size in bytes divided by its actual size. Each document's copy count follows
a Poisson distribution with that mean, using inverse transform sampling on a hash of the document. Documents are
therefore sampled independently, skewed sources need no dedicated task, and task retries produce the same counts.
Only built-in functions run on executors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skillweave.frames import literal_frame
from skillweave.llm.corpus import (
    shuffle_partitions,
    deterministic_uniform,
    text_or_empty,
)
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize_measured

# Maximum number of copies of a document that a task generates in one chunk.
COPIES_PER_TASK = 1_024


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in bytes, target mixture ``share`` and repetition ``rate`` of each ``source``.

    A document's size is its UTF-8 length plus one, and the target mixture size is ``epochs`` times the corpus size.
    ``weights`` are normalized to sum to one over the sources present; unlisted sources get zero weight. By default,
    a source's weight is its size to the power ``1 / temperature``, which upsamples small sources. Null is treated as
    a regular source.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or temperature < 1
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature at least 1."
        )
    sizes = docs.groupBy("source").agg(
        F.sum(octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        scale = max(weights.values(), default=0) or 1
        rows = [(source, weight / scale) for source, weight in weights.items()]
        weights_df = literal_frame(
            docs.sparkSession, rows, {"name": "string", "weight": "double"}
        )
        weighted = sizes.join(
            weights_df, sizes.source.eqNullSafe(weights_df.name), "left"
        ).fillna(0.0, ["weight"])
    # Sum as decimals so that the total does not depend on aggregation order.
    total_weight = F.sum(col("weight").cast("decimal(38,18)"))
    weighted, totals = materialize_measured(
        weighted, size=F.sum("size"), weight=total_weight
    )
    share = col("weight") / float(totals["weight"] or 1)
    rate = share * float(epochs * (totals["size"] or 0)) / col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Resample documents at their source's rate and return them in a global pseudo-random order.

    ``rates`` has one row per ``source`` with its ``rate``; sources without a rate are dropped. All columns are kept,
    and two are added or replaced: ``copy`` is the zero-based copy index, and ``shuffle_key`` is the sort key.
    Sampling depends on the seed, the id and the full text, any of which may be null or empty. Duplicate rows therefore
    get the same copy count and sort keys. Empty input produces empty output.
    """
    source = struct(col("source").alias("name")).alias("source")
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty()).alias("identity")
    rows = docs.drop("copy", "shuffle_key").select(
        source, doc_hash, struct("*").alias("row")
    )
    joined = lookup_join(rows, rates.select(source, "rate"), "source")
    sampled = joined.select(
        "row",
        "identity",
        poisson_quantile(deterministic_uniform("identity"), col("rate")).alias(
            "copies"
        ),
    )

    chunks = sampled.withColumn(
        "first", explode(_range_array(lit(0), col("copies"), COPIES_PER_TASK))
    )
    if (rates.agg(F.max("rate")).first()[0] or 0) > COPIES_PER_TASK:
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "identity", "first"
        )
    chunk_end = least(col("first") + COPIES_PER_TASK, "copies")
    copies = chunks.withColumn("copy", explode(_range_array(col("first"), chunk_end)))
    return _sort_by_shuffle_key(
        copies.select(
            "row.*", "copy", xxhash64("identity", "copy").alias("shuffle_key")
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Probability masses are summed relative to the mass nine standard deviations below the mean, which avoids underflow
    for any mean. The mass outside the summed range is below double precision.
    """
    margin = 9 * sqrt(mean)
    min_count = greatest(floor(mean - margin), lit(0))
    counts = sequence(min_count, ceil(mean + margin) + 12)

    def accumulate_mass(threshold: Column) -> Column:
        def update_state(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            quantile = state["passed"] + (total <= state["limit"]).cast("bigint")
            return make_state(
                state["mass"] * mean / (count + 1), total, quantile, state["limit"]
            )

        return aggregate(
            counts, make_state(lit(1.0), lit(0.0), min_count, threshold), update_state
        )

    def make_state(
        mass: Column, total: Column, quantile: Column, threshold: Column
    ) -> Column:
        return struct(
            mass.alias("mass"),
            total.alias("total"),
            quantile.alias("passed"),
            threshold.alias("limit"),
        )

    return accumulate_mass(probability * accumulate_mass(lit(0.0))["total"])["passed"]


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. The key is uniform, so range partitioning needs no sampling pass."""
    num_partitions = shuffle_partitions(df)
    high_bits = shiftright("shuffle_key", 32) + 2**31
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _range_array(start: Column, stop: Column, step: int = 1) -> Column:
    """Return ``range(start, stop, step)`` as an array column, or null if the range is empty."""
    return when(start < stop, sequence(start, stop - 1, lit(step).cast("bigint")))
