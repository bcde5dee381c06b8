WITH links AS ${bridge_from_name}
SELECT * FROM ${curated_by_links}
