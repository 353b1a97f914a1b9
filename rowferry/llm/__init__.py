"""Prepare text for training language models: archive, extract, identify, filter, deduplicate, mix and tokenize it.

Each operator has its own module, and ``jobs`` applies them to a folder of tables. Operators select input columns by
name (``doc_id``, ``text`` and ``lang``; ``page_id``, ``url`` and ``html``). They read no other columns, so extra
columns may have any name. Functions that filter or rewrite documents pass extra columns through unchanged.
"""
