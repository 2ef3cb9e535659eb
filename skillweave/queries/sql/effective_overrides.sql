SELECT DISTINCT ON (kind, tenant_id, entity_id) *
FROM cleaned_overrides
WHERE tenant_id || entity_id IS NOT NULL AND visibility_state IN ('enabled', 'hidden')
ORDER BY updated_at DESC NULLS LAST, visibility_state DESC, updated_by
