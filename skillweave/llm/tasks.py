"""Run Python functions on executors via Arrow, converting only a small batch of rows to Python objects at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

DEFAULT_BATCH_ROWS = 512


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. Use a small ``batch_rows`` for very large rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, batch_rows).columns
                    ),
                    strict=True,
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(transform(iter_rows(batches)))
        while chunk := list(islice(results, batch_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def map_values(
    values: Column, func_factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Column:
    """Apply a function to every value. ``func_factory`` builds it once per task, with any lookup tables or caches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(process_batches, result_type)(values)
