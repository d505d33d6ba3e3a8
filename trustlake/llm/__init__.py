"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Nothing else in Trustlake depends on this package. Per-document operators are column functions;
corpus-level operators take a DataFrame and the names of the input columns.
"""
