"""Prepare text corpora for language model training: filter, deduplicate, redact, tokenize and pack.

Unless documented otherwise, null text is treated as empty, text is never truncated, duplicate rows
get no special handling, empty input produces empty output, and output columns overwrite input
columns of the same name.
"""
