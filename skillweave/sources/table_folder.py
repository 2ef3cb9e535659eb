"""Read Parquet input tables stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from skillweave.frames import ddl
from skillweave.model import SERVING_TABLES
from skillweave.sources.schemas import FOLDER_TABLES, ONTOLOGY_TABLES

# Maps each curated and ontology table to its Parquet table and, if that table is shared, the kind to filter on.
_LOCATIONS = {
    "skills": ("curated_entities", "skill"),
    "skill_synonyms": ("curated_synonyms", None),
    "skill_redirects": ("curated_redirects", None),
    "skill_implies": ("curated_implies", None),
    "capabilities": ("curated_entities", "capability"),
    "capability_skills": ("curated_links", None),
    "skill_sources": ("curated_sources", "skill"),
    "capability_sources": ("curated_sources", "capability"),
    "skill_visibility": ("tenant_overrides", "skill"),
    "capability_visibility": ("tenant_overrides", "capability"),
    "ontology_skills": ("ontology_records", "skill"),
    "ontology_concepts": ("ontology_records", "concept"),
}
_COLUMNS = {
    table.curated_file: table.columns for table in SERVING_TABLES.values()
} | ONTOLOGY_TABLES


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of the folder's tables by name. Also accepts the equivalent ``Store`` table names."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter([*FOLDER_TABLES, *_LOCATIONS])

    def __len__(self) -> int:
        return len(FOLDER_TABLES) + len(_LOCATIONS)

    def stream(self, name: str, max_batch_bytes: int | None = 64 * 2**30) -> DataFrame:
        """Read a table as a stream that picks up new files, limiting each micro-batch to ``max_batch_bytes``."""
        reader = self.spark.readStream.schema(ddl(FOLDER_TABLES[name]))
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # Using a glob allows the path to be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        if name in FOLDER_TABLES:
            return self.spark.read.schema(ddl(FOLDER_TABLES[name])).parquet(
                f"{self.folder}/{name}.parquet"
            )
        table, kind = _LOCATIONS[name]
        if kind is None:
            return self[table]
        df = (
            self[table]
            .filter(f"kind = '{kind}'")
            .withColumnRenamed("entity_id", f"{kind}_id")
        )
        return df.selectExpr(*_COLUMNS[name])
