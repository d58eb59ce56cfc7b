"""Text corpus preprocessing for language model training: filter, repair, deduplicate, redact, mix, tokenize, shard.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables. Nothing else in the
library depends on this package.

Throughout the package, a word is a run of characters other than ASCII whitespace, and null text is treated as empty.
"""
