"""Text corpus preparation for language model training. The rest of the library does not depend on this package.

Operators load each text in full, so memory use scales with the longest text. Empty input produces an empty result with
the usual schema. Each operator's docstring describes how it handles nulls, ties, duplicates and column name collisions.
"""
