"""Text preprocessing for language model training: extraction, filtering, deduplication, scrubbing and tokenization.

The operators take DataFrames with a ``text`` column, and most also need an integer ``doc_id``. Nothing
else in the library depends on this package.
"""
