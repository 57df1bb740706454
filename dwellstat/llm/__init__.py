"""Preparing text corpora for language-model training, as Spark jobs.

Deduplication (exact, near and by passage), language identification, URL and
page cleaning, tokenization and its storage, sequence packing and exact vector
search.  Each module holds one operator over DataFrames; ``queries`` applies
them to a folder of tables.
"""
