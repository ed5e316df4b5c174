"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, score, encode and store it.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; some also require ``lang`` and ``source``. Additional
columns may have any name. Operators that add columns overwrite existing columns of the same name and preserve the rest.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
