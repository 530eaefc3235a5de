"""Operators that prepare text for training language models: filtering, deduplication, scrubbing, encoding, packing.

Documents are rows with `doc_id` and `text` columns. `queries` applies each operator to a data directory. Nothing else
in the library depends on this package.
"""
