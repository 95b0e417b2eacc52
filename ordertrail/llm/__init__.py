"""Prepare text corpora for language-model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
returns one row per input row, including duplicates, and adds its output columns to the input's.
An output column replaces any input column of the same name. Null text is treated as empty, text
is never truncated, and empty input produces an empty result.
"""
