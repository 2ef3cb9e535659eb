"""A folder of named tables with atomic multi-table commits.

Each new table state is staged in a new folder that is invisible to readers. A commit then adds a small, numbered
manifest listing the folders of all tables. A job that stops before committing has no visible effect. Data is never
overwritten in place, so a plan can safely read the table that it is replacing.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skillweave.concurrency import map_concurrently
from skillweave.errors import ConcurrentCommit, MissingTable, SchemaChanged
from skillweave.frames import ddl, empty_frame
from skillweave.storage import files
from skillweave.storage.scratch import WRITE_OPTIONS, scratch_path


@dataclass(frozen=True)
class TableFiles:
    """Metadata for one table state: its schema and its data folders under ``<store>/<table name>``."""

    columns: Mapping[str, str]
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    bucket_count: int | None = None


class Store(Mapping[str, DataFrame]):
    """A mapping of the tables under ``root``, as of the latest commit found on opening or made by this instance.

    Only one writer is supported at a time; a second writer's commit raises ``ConcurrentCommit``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        last_commit = files.find_last_matching_name(
            spark, f"{self.root}/commits/*.json"
        )
        self._commit_number = (
            int(last_commit.removesuffix(".json")) if last_commit else 0
        )
        self._tables: dict[str, TableFiles] = {}
        self._progress: dict[str, int] = {}
        self._followers: list[Callable[[Collection[str]], None]] = []
        if self._commit_number:
            manifest = json.loads(
                files.read_text(spark, self._commit_path(self._commit_number))
            )
            self._tables = {
                name: TableFiles(**entry) for name, entry in manifest["tables"].items()
            }
            self._progress = manifest["progress"]

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store that is deleted when the application exits."""
        return cls(spark, scratch_path(spark, "store"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(f"{self.root} has no table {name}.")
        return self.read(name, self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def sql(self, statement: str) -> DataFrame:
        """Register each table as a temporary view of the same name, then run a Spark SQL statement."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def files_of(self, name: str) -> TableFiles | None:
        """Return a table's committed state, or None if the table does not exist."""
        return self._tables.get(name)

    def paths(self, name: str, state: TableFiles | None = None) -> list[str]:
        """Return a table's data folder paths for ``state``, which defaults to the committed state."""
        return [
            f"{self.root}/{name}/{folder}"
            for folder in (state or self._tables[name]).folders
        ]

    def unused_paths(self) -> list[str]:
        """List folders orphaned by earlier states or aborted writes. They are safe to delete when no job is running."""
        unused = []
        for name, state in self._tables.items():
            in_use = {folder.partition("/")[0] for folder in state.folders}
            write_folders = files.list_names(self.spark, f"{self.root}/{name}")
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in write_folders
                if folder not in in_use
            ]
        return unused

    def progress(self, stream_name: str) -> int | None:
        """Return the ID of a stream's last committed micro-batch, if any."""
        return self._progress.get(stream_name)

    def read(self, name: str, state: TableFiles) -> DataFrame:
        """Read a committed or staged state of a table."""
        if not state.folders:
            return empty_frame(self.spark, state.columns)
        base_path = f"{self.root}/{name}"
        reader = (
            self.spark.read.format(state.file_format)
            .schema(ddl(state.columns))
            .option("basePath", base_path)
        )
        return reader.load(self.paths(name, state)).selectExpr(*state.columns)

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> TableFiles:
        """Stage rows that will replace the table on commit."""
        folder = f"write=w{uuid.uuid4().hex}"
        writer = df.write.options(ignoreNullFields=False, **WRITE_OPTIONS)
        writer.save(
            f"{self.root}/{name}/{folder}", file_format, partitionBy=partition_by
        )
        return TableFiles(dict(df.dtypes), [folder], file_format)

    def stage_append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Stage rows that will be appended to the table on commit."""
        observation = Observation()
        appended = self.stage(
            name, df.observe(observation, count("*").alias("rows")), partition_by
        )
        committed = self._tables[name].folders if name in self else ()
        return replace(
            appended,
            folders=(
                [*committed, *appended.folders]
                if observation.get["rows"]
                else committed
            ),
        )

    def read_appended(self, name: str, state: TableFiles) -> DataFrame:
        """Read only the uncommitted rows of a state returned by ``stage_append``."""
        committed = set(self._tables[name].folders if name in self else ())
        return self.read(
            name,
            replace(
                state,
                folders=[folder for folder in state.folders if folder not in committed],
            ),
        )

    def stage_all(
        self, tables: Mapping[str, DataFrame], skip: Collection[str] = ()
    ) -> dict[str, TableFiles]:
        """Stage multiple tables concurrently. If the mapping is lazy, their plans are also built concurrently."""
        names = [name for name in tables if name not in skip]
        return dict(
            map_concurrently(lambda name: (name, self.stage(name, tables[name])), names)
        )

    def commit(
        self,
        staged: Mapping[str, TableFiles],
        progress: Mapping[str, int] | None = None,
        recreate: bool = False,
    ) -> None:
        """Atomically publish the staged tables and record stream progress.

        Schema changes to existing tables are rejected unless ``recreate`` is set.
        """
        for name, state in staged.items():
            if (
                not recreate
                and name in self
                and self._tables[name].columns != state.columns
            ):
                raise SchemaChanged(
                    f"The columns of {name} have changed; it must be recreated."
                )
        tables = {**self._tables, **staged}
        progress = {**self._progress, **(progress or {})}
        manifest = {
            "tables": {name: asdict(state) for name, state in tables.items()},
            "progress": progress,
        }
        commit_number = self._commit_number + 1
        if not files.write_text_if_absent(
            self.spark, self._commit_path(commit_number), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentCommit(
                f"{self.root} was changed by another writer; open it again and retry."
            )
        self._commit_number, self._tables, self._progress = (
            commit_number,
            tables,
            progress,
        )
        for callback in self._followers:
            callback(staged.keys())

    def after_commit(self, callback: Callable[[Collection[str]], None]) -> None:
        """Register a callback that receives the changed table names after each commit by this instance."""
        self._followers.append(callback)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        recreate: bool = False,
        staged: Mapping[str, TableFiles] | None = None,
    ) -> None:
        """Atomically replace the given tables in full. Tables already in ``staged`` are not rewritten."""
        staged = staged or {}
        self.commit(
            {**staged, **self.stage_all(tables, skip=staged)}, recreate=recreate
        )

    def create_missing(self, schemas: Mapping[str, Mapping[str, str]]) -> None:
        """Create any missing tables as empty tables with the given schemas."""
        missing = {
            name: TableFiles(dict(columns))
            for name, columns in schemas.items()
            if name not in self
        }
        if missing:
            self.commit(missing)

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:012d}.json"
