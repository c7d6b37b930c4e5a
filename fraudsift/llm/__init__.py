"""Text corpus preparation for language model training.

Filtering: ``toxicity``, ``quality``, ``language_id`` and ``secret_scan``.
Near-duplicate removal: ``simhash`` for texts and ``embedding_dedup`` for vectors.
Output: ``byte_bpe``, ``packing``, ``token_files`` and ``sharding``.

``queries`` applies each of them to the tables in a data directory. Nothing else in fraudsift
depends on this subpackage.
"""
