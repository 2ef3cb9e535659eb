"""Merge-on-read tables for streaming upserts, whose cost scales with the micro-batch rather than the table.

An upsert only appends its own pre-merged rows, which readers merge with the existing data. Recent appends are
compacted once their combined size reaches that of the preceding folder, so a table of n rows spans about log n folders
and each row is rewritten about log n times.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skillweave.storage import files
from skillweave.storage.store import Store, TableFiles


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. ``merge`` reduces rows to one per key and must be commutative and associative."""

    name: str
    merge: Callable[[DataFrame], DataFrame]

    @property
    def log(self) -> str:
        """The name of the underlying log table, in which a key may appear once per folder."""
        return f"{self.name}_log"

    def read(self, store: Store) -> DataFrame:
        """Return the merged table, with one row per key."""
        return (
            self.merge(store[self.log])
            if len(store.paths(self.log)) > 1
            else store[self.log]
        )

    def stage_upsert(self, store: Store, changes: DataFrame) -> dict[str, TableFiles]:
        """Append the changes, compact if needed, and return the staged state to commit."""
        state = store.stage_append(self.log, self.merge(changes))
        sizes = [files.size(store.spark, path) for path in store.paths(self.log, state)]
        compaction_start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if compaction_start is not None:
            recent_df = store.read(
                self.log, replace(state, folders=state.folders[compaction_start:])
            )
            compacted = store.stage(self.log, self.merge(recent_df))
            state = replace(
                state, folders=[*state.folders[:compaction_start], *compacted.folders]
            )
        return {self.log: state}
