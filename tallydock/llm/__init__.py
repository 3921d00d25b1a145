"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. Its operators may read their input more than once, so the input
must be deterministic, such as a stored table.
"""
