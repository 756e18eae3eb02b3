"""Preparing text corpora for language-model training: deduplication, language
identification, URL filtering, search, archives, tokenisation and packing.

Tables are plain DataFrames. ``documents`` has ``doc_id`` and ``text`` columns,
``pages`` has ``page_id``, ``url`` and ``html``, ``embeddings`` has ``vec_id``
and ``embedding``. Operators read only the columns they name, so further
columns, whatever they are called, do no harm. Rows whose id is null cannot be
named in a result and are left out.
"""
