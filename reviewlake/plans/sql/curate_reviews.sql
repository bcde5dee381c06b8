WITH links AS ${bridge_from_key}
SELECT * FROM ${curated_by_links}
