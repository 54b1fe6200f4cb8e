"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or chat turns):
chat formatting, near and exact deduplication, quality rules, token counts, BPE
encoding, personal data, repeated passages, secrets, and packing.  Operators take
and return DataFrames; ``adpulse.llm.queries`` applies them to stored tables.
"""
