"""Join texts to a table of row keys while shuffling as little text as possible.

Small key sets are broadcast, so no text is shuffled. For larger sets, a Bloom filter (Bloom, 1970) is broadcast
instead, and only the texts that pass it are shuffled for the join. Sets too large for the maximum filter size fall back
to a full shuffle join. All strategies return the same rows, and only built-in functions run on executors.
"""

import math
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from skillweave.storage.scratch import materialize

# A hash table of this many row keys takes about 50 MB.
MAX_BROADCAST_KEYS = 400_000

# Each block is a 4 KB Spark bitmap, so the largest filter takes 64 MB.
_BLOCK_BITS_LOG2 = 15
_BLOCK_BITS = 2**_BLOCK_BITS_LOG2
MAX_FILTER_BLOCKS = 2**14

# With three probes, the false positive rate is 0.5% at 16 bits per key and 15% at 4.
_PROBES = 3
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4


def join_on_row_key(
    df: DataFrame,
    keys: DataFrame,
    key_count: int,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a wide DataFrame on ``row_key`` to a narrow, materialized table of ``key_count`` rows with unique keys.

    Join types that keep unmatched rows may scan ``df`` twice.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), "row_key", how)
    if key_count * _MIN_BITS_PER_KEY > MAX_FILTER_BLOCKS * _BLOCK_BITS:
        return df.join(keys, "row_key", how)
    candidates, unmatched = split_by_bloom_filter(df, keys, key_count)
    joined = candidates.join(keys, "row_key", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not."""
    n_blocks = min(
        MAX_FILTER_BLOCKS, math.ceil(max(key_count, 1) * _BITS_PER_KEY / _BLOCK_BITS)
    )
    block_id = pmod(F.hash("row_key"), lit(n_blocks))
    bits = [
        shiftrightunsigned(xxhash64("row_key"), probe * _BLOCK_BITS_LOG2).bitwiseAND(
            _BLOCK_BITS - 1
        )
        for probe in range(_PROBES)
    ]
    # Repartition before aggregating; otherwise every task would shuffle a partial bitmap for every block.
    by_block = keys.select(
        block_id.alias("filter_block"), array(*bits).alias("bits")
    ).repartition("filter_block")
    set_bits = by_block.select("filter_block", explode("bits").alias("bit"))
    bitmaps = materialize(
        set_bits.groupBy("filter_block").agg(
            bitmap_construct_agg("bit").alias("filter_bitmap")
        )
    )

    probed = df.join(broadcast(bitmaps), block_id == col("filter_block"), "left")
    might_match = reduce(
        and_, (_is_bit_set(col("filter_bitmap"), bit) for bit in bits)
    ).eqNullSafe(True)
    return probed.filter(might_match).drop(*bitmaps.columns), probed.filter(
        ~might_match
    ).drop(*bitmaps.columns)


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
