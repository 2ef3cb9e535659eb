"""Schemas for the raw tables and other inputs."""

from skillweave.model import IMPLIES, LINKS, REDIRECTS, SYNONYMS, TEXT, TIME

# The ledger has one row per import. Counts are null where migrated history did not record them.
FEED_BATCHES = {
    "import_batch_id": TEXT,
    "version_label": TEXT,
    "file_path": TEXT,
    "file_sha256": TEXT,
    "imported_at": TIME,
    "skill_count": "bigint",
    "attribution_count": "bigint",
    "is_current": "boolean",
    "previous_batch_id": TEXT,
}

# Skill attributes provided by the feed, excluding the ID.
FEED_ATTRIBUTES = {
    "name": TEXT,
    "type_id": TEXT,
    "type_name": TEXT,
    "info_url": TEXT,
    "description": TEXT,
    "description_source": TEXT,
    "category_id": "bigint",
    "category_name": TEXT,
    "subcategory_id": "bigint",
    "subcategory_name": TEXT,
    "is_software": "boolean",
    "is_language": "boolean",
}

FEED_SNAPSHOTS = {
    "import_batch_id": TEXT,
    "source_id": TEXT,
    "skill_id": TEXT,
    **FEED_ATTRIBUTES,
    "payload": TEXT,
    "imported_at": TIME,
}

FEED_ID_MAP = {
    "source_id": TEXT,
    "skill_id": TEXT,
    "first_seen_at": TIME,
    "last_seen_at": TIME,
    "first_name": TEXT,
    "last_name": TEXT,
}

FEED_ATTRIBUTIONS = {
    "import_batch_id": TEXT,
    "name": TEXT,
    "text": TEXT,
    "imported_at": TIME,
}

ONTOLOGY_RECORDS = {
    "name": TEXT,
    "payload": TEXT,
    "import_ref": TEXT,
    "imported_at": TIME,
}

FEED_TABLES = {
    "feed_batches": FEED_BATCHES,
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_id_map": FEED_ID_MAP,
    "feed_attributions": FEED_ATTRIBUTIONS,
}
ONTOLOGY_TABLES = {
    "ontology_skills": ONTOLOGY_RECORDS,
    "ontology_concepts": ONTOLOGY_RECORDS,
}
RAW_TABLES = FEED_TABLES | ONTOLOGY_TABLES

# The Parquet tables in a table folder. Equivalent skill and capability tables are combined and distinguished by kind.
FOLDER_TABLES = {
    "curated_entities": {
        "kind": TEXT,
        "entity_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "skill_type": TEXT,
        "group_name": TEXT,
        "lifecycle_state": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    "curated_synonyms": SYNONYMS.columns,
    "curated_redirects": REDIRECTS.columns,
    "curated_implies": IMPLIES.columns,
    "curated_links": LINKS.columns,
    "curated_sources": {
        "kind": TEXT,
        "entity_id": TEXT,
        "source": TEXT,
        "source_id": TEXT,
        "source_uri": TEXT,
        "imported_at": TIME,
    },
    "tenant_overrides": {
        "kind": TEXT,
        "tenant_id": TEXT,
        "entity_id": TEXT,
        "visibility_state": TEXT,
        "updated_at": TIME,
        "updated_by": TEXT,
    },
    "feed_batches": FEED_BATCHES,
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_exports": {
        "version_label": TEXT,
        "array_name": TEXT,
        "file_position": "bigint",
        "payload": TEXT,
        "file_name": TEXT,
        "received_at": TIME,
        "set_current": "boolean",
    },
    "ontology_records": {"kind": TEXT, **ONTOLOGY_RECORDS},
    "skill_mentions": {
        "mention_id": "bigint",
        "tenant_id": TEXT,
        "profile_id": "bigint",
        "profile_kind": TEXT,
        "raw_text": TEXT,
        "observed_at": TIME,
        "received_at": TIME,
    },
    "distinct_skill_pairs": {
        "skill_id": TEXT,
        "other_skill_id": TEXT,
        "judged_at": TIME,
        "judged_by": TEXT,
    },
}
