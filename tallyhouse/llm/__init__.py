"""Text preparation for language-model training: filtering, deduplication, mixing and output.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore columns they do not use,
regardless of name. Null text is treated as empty, text is never truncated, and empty input
produces an empty result. Nothing else in the library depends on this package.
"""
