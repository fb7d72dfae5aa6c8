"""Operators that turn a raw text corpus into training data for language models.

They cover filtering (`urls`, `quality`, `toxicity`), deduplication (`minhash`, `embeddings`,
`substrings`, `fingerprints`) and preparation (`mixing`, `bpe`, `sharding`). A corpus is a
DataFrame with an integer `doc_id` and a `text` column. Rows with the same id are treated as
duplicates of one document, and each document must fit in a task's memory.

Nothing else in pinmap imports this package.
"""
