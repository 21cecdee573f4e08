"""Preparation of language-model training data: text quality, duplicates,
boilerplate, secrets, web pages, mixing, packing, scoring and vector search.

Each module holds one operator that takes and returns DataFrames;
``roadwatch.llm.queries`` applies them to a folder of stored tables.
"""
