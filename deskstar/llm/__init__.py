"""Preparation of text corpora for model training: quality votes, near duplicates, secrets,
personal data, languages, token counts, source mixing, sequence packing, vector search and
reply threads. Nothing else in the library depends on this package."""
