"""The interface between a catalogue data source and the merge step."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from skillweave.concurrency import once
from skillweave.storage.scratch import materialize


@dataclass(frozen=True)
class Source:
    """A named source with a loader that returns cleaned rows for each serving table it feeds.

    Each loader returns at least that table's columns. Loaders are lazy, so a query only plans the tables it uses.
    ``unreduced`` optionally provides loaders that skip deduplication, saving a shuffle when the merge would
    deduplicate anyway. ``for_all_tables`` is an optional variant of the source that computes expensive shared
    work only once. ``shuffled`` lists the tables that cost more to recompute than to read from storage.
    """

    name: str
    tables: Mapping[str, Callable[[], DataFrame]]
    unreduced: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    for_all_tables: "Source | None" = None
    shuffled: Collection[str] = ()

    def stored(self) -> "Source":
        """Return a copy that materializes each ``shuffled`` table to scratch storage on first use."""

        def make_cached_loader(name: str) -> Callable[[], DataFrame]:
            return once(lambda: materialize(self.tables[name]()))

        unreduced = {
            name: loader
            for name, loader in self.unreduced.items()
            if name not in self.shuffled
        }
        return Source(
            self.name,
            {
                **self.tables,
                **{name: make_cached_loader(name) for name in self.shuffled},
            },
            unreduced,
        )
