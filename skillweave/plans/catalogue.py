"""Lazy plans that build the ten serving tables from any number of sources."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from skillweave.concurrency import once
from skillweave.frames import Tables
from skillweave.functions.sql import quoted_list
from skillweave.model import IMPLIES, SERVED_STATES, SERVING_TABLES, SKILLS
from skillweave.operators.joins import lookup_join
from skillweave.plans.curated import curated_source
from skillweave.plans.feed import feed_source
from skillweave.plans.ledger import get_current_snapshot
from skillweave.plans.merge import MERGE_RULES, union_inputs
from skillweave.plans.ontology import ontology_source
from skillweave.plans.source import Source
from skillweave.storage.scratch import materialize

MERGED = "merged"
# Tables that are served without further processing after the merge.
PASSTHROUGH_TABLES = tuple(name for name in SERVING_TABLES if name != IMPLIES.name)


class Catalogue(Mapping[str, DataFrame]):
    """Serving tables keyed by name, merged from sources listed in descending priority."""

    def __init__(self, sources: Sequence[Source], written_tables: Tables | None = None):
        self.sources = {source.name: source for source in sources}
        self._written = written_tables or {}
        self._candidates: dict[str, DataFrame] = {}
        self.skill_ids = once(self._store_skill_ids)

    @classmethod
    def from_raw(
        cls, raw_tables: Tables, feed_lifecycle_state: str = "published"
    ) -> "Catalogue":
        """Build the default catalogue from the curated tables, current feed batch and ontology, in priority order."""
        feed = feed_source(
            lambda: get_current_snapshot(
                raw_tables["feed_snapshots"], raw_tables["feed_batches"]
            ),
            feed_lifecycle_state,
        )
        return cls([curated_source(raw_tables), feed, ontology_source(raw_tables)])

    def with_source(self, source: Source) -> "Catalogue":
        """Return a catalogue where ``source`` replaces the one with the same name, or is added at lowest priority."""
        return Catalogue(list((self.sources | {source.name: source}).values()))

    def with_written(self, tables: Tables) -> "Catalogue":
        """Return a copy that reads the serving tables already written from this catalogue instead of merging again."""
        written_tables = {
            name: tables[name] for name in PASSTHROUGH_TABLES if name in tables
        }
        return Catalogue(list(self.sources.values()), written_tables)

    def for_all_tables(self) -> "Catalogue":
        """Return a copy for jobs that read every table. Work shared between tables runs once for all such jobs."""
        return Catalogue(
            [source.for_all_tables or source for source in self.sources.values()]
        )

    def for_all_layers(self) -> "Catalogue":
        """Like ``for_all_tables``, but materialize expensive source tables for jobs that both merge and check them."""
        return Catalogue(
            [source.stored() for source in self.for_all_tables().sources.values()]
        )

    def layers(self) -> list[tuple[str, str]]:
        """Return (layer, table) pairs: each source with the tables it provides, and ``merged`` with every table."""
        source_layers = [
            (source.name, table)
            for source in self.sources.values()
            for table in source.tables
        ]
        return [*source_layers, *((MERGED, table) for table in SERVING_TABLES)]

    def layer_rows(self, layer: str, name: str) -> DataFrame:
        """Return a serving table's rows in one of the ``layers``."""
        return (
            self.merged(name) if layer == MERGED else self.sources[layer].tables[name]()
        )

    def candidates(self, name: str) -> DataFrame:
        """Return the union of all source rows for a table, tagged with ``input_name`` and ``input_rank``."""
        if name not in self._candidates:
            contributing_sources = [
                source for source in self.sources.values() if name in source.tables
            ]
            inputs = {
                source.name: source.unreduced.get(name, source.tables[name])()
                for source in contributing_sources
            }
            self._candidates[name] = union_inputs(SERVING_TABLES[name], inputs)
        return self._candidates[name]

    def merged(self, name: str) -> DataFrame:
        """Return a merged table. It matches the served table, except that implications are not yet filtered."""
        if name in self._written:
            return self._written[name]
        return MERGE_RULES[name](self.candidates(name)).selectExpr(
            *SERVING_TABLES[name].columns
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.merged(name)
        return (
            between_known_skills(df, self.skill_ids()) if name == IMPLIES.name else df
        )

    def __contains__(self, name: object) -> bool:
        return name in SERVING_TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(SERVING_TABLES)

    def __len__(self) -> int:
        return len(SERVING_TABLES)

    def _store_skill_ids(self) -> DataFrame:
        if SKILLS.name in self._written:
            return skill_ids(self._written)
        return materialize(
            self.candidates(SKILLS.name)
            .select("skill_id")
            .filter("skill_id IS NOT NULL")
            .distinct()
        )


def skill_ids(serving: Tables) -> DataFrame:
    """Return the non-null skill ids in a DataFrame that is cheap to rescan. A ``Catalogue`` skips the ranking step."""
    if isinstance(serving, Catalogue):
        return serving.skill_ids()
    return serving[SKILLS.name].select("skill_id").filter("skill_id IS NOT NULL")


def between_known_skills(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Return the edges whose ``from_skill_id`` and ``to_skill_id`` both match a ``skill_id`` in ``known``."""
    valid_edges = edges
    for join_key in ("to_skill_id", "from_skill_id"):
        valid_edges = lookup_join(
            valid_edges,
            known.selectExpr(f"skill_id AS {join_key}"),
            join_key,
            "left_semi",
        )
    return valid_edges.selectExpr(*edges.columns)


def filter_served(entities: DataFrame, id_column: str = "skill_id") -> DataFrame:
    """Return the skills or capabilities visible to applications: those with a non-null id and a served state."""
    return entities.filter(
        f"{id_column} IS NOT NULL AND lifecycle_state IN ({quoted_list(SERVED_STATES)})"
    )
