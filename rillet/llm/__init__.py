"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator and the query that applies it to a whole table:
toxicity, shingle_join, packing, token_files, sharding, exact_search, licenses,
mixing, quality and permutation_index.  ``tokens`` encodes texts for two of them.
"""
