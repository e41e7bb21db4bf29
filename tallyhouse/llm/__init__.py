"""Text corpus preprocessing for language model training.

Includes filtering (``language``, ``quality``, ``toxicity``, ``decontamination``), deduplication (``line_dedup``,
``near_duplicates``, ``substring_dedup``), tokenization (``bpe``, ``token_store``) and ``vector_search``.

Operators take a DataFrame with ``doc_id`` and ``text`` and return the same rows with output columns added.
Existing columns with the same names are overwritten, and all others pass through. Null text is treated as empty.
"""
