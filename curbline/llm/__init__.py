"""Operators that turn a corpus into training data: archives, filters, deduplication, search, tokenization and sharding.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``. Other
columns never affect the result, regardless of name. Null text is treated as empty, and empty input yields empty output.

Texts are never truncated. Each is processed whole, so a task needs many times the text's size in memory.
"""
