SELECT * REPLACE (fold(tenant_id) AS tenant_id, fold(entity_id) AS entity_id,
                  fold(visibility_state) AS visibility_state, trim(updated_by, ' ') AS updated_by)
FROM tenant_overrides
