"""Corpus preparation for LLM training: filtering, deduplication, tokenization and data layout.

Operators take and return DataFrames; ``jobs`` applies each to a directory of tables. Nothing else
in the library imports this subpackage.

All operators process texts without truncation and return an empty result for empty input. Output
columns overwrite input columns of the same name, and no other names are reserved. Each operator's
docstring describes how it handles nulls, ties and duplicate rows.
"""
