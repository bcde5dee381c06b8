SELECT * FROM ${bridge_from_key}
