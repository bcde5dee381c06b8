WITH links AS ${bridge_from_array}
SELECT * FROM ${curated_by_links}
