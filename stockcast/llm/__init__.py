"""Preparation of language-model training text: filters, deduplication, search,
tokenization, archives and packing, each an operator on DataFrames."""
