"""Text corpus preparation for language-model training: extraction, filtering, deduplication, search and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. They read no other columns unless
documented, so additional columns may have any name. Null text is treated as an empty string, and an empty input
produces an empty result.
"""
