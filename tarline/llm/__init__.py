"""Operators that prepare text, conversations and embeddings for training language models.

All operators follow the same contract. Unused columns are passed through or dropped, as documented
per operator, and never affect the result regardless of their names. An input column with the same
name as an output column is overwritten. Empty input produces an empty DataFrame with the usual
schema. Results are independent of input partitioning, so failed tasks can be retried safely.
"""
