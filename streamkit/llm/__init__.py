"""Text-corpus operators: tokens, shards, filters, near duplicates, personal data, quality.

Each module holds one operator with a general interface; :mod:`streamkit.llm.jobs`
applies them to the corpus tables.  Nothing else in the library imports this package.
"""
