SELECT 'key' AS link_kind, * FROM ${bridge_from_key}
UNION ALL SELECT 'list', * FROM ${bridge_from_array}
UNION ALL SELECT 'name', * FROM ${bridge_from_name}
