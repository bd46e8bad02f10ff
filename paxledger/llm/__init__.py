"""Training data preparation for language models: archives, deduplication, tokenization and search.

Nothing else in the library depends on this package. See ``records`` for how its operators handle
null ids, duplicate rows and extra columns.
"""
