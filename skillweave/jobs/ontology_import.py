"""Import a version of the ontology, fully replacing the previous one."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import json_object_keys, lit, size

from skillweave.errors import ImportRejected
from skillweave.frames import Tables, union_all
from skillweave.plans.quality import check_raw
from skillweave.sources.ontology_files import (
    ONTOLOGY_FILES,
    read_version_ref,
    read_ontology_records,
)
from skillweave.storage.store import Store


def import_ontology(
    store: Store, ontology_dir: str, imported_at: datetime | None = None
) -> None:
    """Atomically overwrite both raw ontology tables with the records in ``ontology_dir``.

    A missing file is an error. An unreadable file, or a missing or duplicate name, raises ``ImportRejected``.
    """
    audit_columns = {
        "import_ref": lit(read_version_ref(store.spark, ontology_dir)).cast("string"),
        "imported_at": lit(imported_at or datetime.now(UTC)),
    }
    staged = store.stage_all(
        {
            table: read_ontology_records(
                store.spark, f"{ontology_dir}/{file_name}"
            ).withColumns(audit_columns)
            for table, file_name in ONTOLOGY_FILES.items()
        }
    )
    staged_dfs = {table: store.read(table, files) for table, files in staged.items()}
    failed_checks_df = check_raw(staged_dfs).filter("NOT passed")
    if not failed_checks_df.isEmpty():
        raise ImportRejected(
            f"The ontology in {ontology_dir} has unreadable, unnamed or repeated records.",
            failed_checks_df,
        )
    store.commit(staged)


def stored_records(raw_tables: Tables) -> DataFrame:
    """Union both raw ontology tables, adding each record's ``kind`` and top-level field count."""
    field_count = size(json_object_keys("payload")).alias("field_count")
    return union_all(
        raw_tables[table].select(
            lit(kind).alias("kind"),
            "name",
            "payload",
            field_count,
            "import_ref",
            "imported_at",
        )
        for kind, table in (
            ("skill", "ontology_skills"),
            ("concept", "ontology_concepts"),
        )
    )
