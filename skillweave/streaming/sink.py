"""Exactly-once ``foreachBatch`` sink that commits micro-batches to a store.

Table changes are committed atomically with the batch id. When Spark replays a micro-batch after a restart,
that id shows whether it has already been applied. The stream's checkpoint is located inside the
store, so the two are always moved or restored together.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skillweave.errors import SkillweaveError
from skillweave.storage.scratch import cached, scratch_scope
from skillweave.storage.store import Store, TableFiles


def for_each_batch(
    stream: DataFrame,
    root: str,
    name: str,
    handler: Callable[[Store, DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(store, batch, batch_id)`` for each uncommitted micro-batch.

    ``handler`` must finish by committing the batch id as the progress of ``name``. With a trigger ``interval`` such
    as ``"1 minute"`` the query keeps running; without one it processes all available data and stops.
    Scratch tables are cleaned up after each micro-batch so they do not accumulate in a long-running stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(stream.sparkSession, root)
        last_committed_id = store.progress(name)
        if last_committed_id is not None and last_committed_id > batch_id:
            raise SkillweaveError(
                f"The checkpoint of {name} is older than its tables in {root}."
            )
        if last_committed_id == batch_id:
            # Stateful operators only commit their state if the micro-batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with _enable_adaptive_execution(batch.sparkSession), scratch_scope():
                handler(store, batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{root}/checkpoints/{name}").start()


def commit_each_batch(
    stream: DataFrame,
    root: str,
    name: str,
    stage_tables: Callable[[Store, DataFrame], Mapping[str, TableFiles]],
    interval: str | None,
) -> StreamingQuery:
    """Run ``for_each_batch`` with a handler that commits the tables returned by ``stage_tables``."""

    def commit_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store.commit(stage_tables(store, batch), progress={name: batch_id})

    return for_each_batch(stream, root, name, commit_batch, interval)


@contextmanager
def _enable_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE to handle skew in micro-batch queries. A stateful stream disables it in its session."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = stream_session.conf.get(config_key)
    stream_session.conf.set(config_key, "true")
    try:
        yield
    finally:
        stream_session.conf.set(config_key, previous_value)
