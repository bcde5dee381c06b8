"""Change data capture (CDC): update stored tables incrementally from a feed of inserts, updates and deletes."""
