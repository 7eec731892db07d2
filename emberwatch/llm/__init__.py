"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:
quality filtering, personal data, site boilerplate, source mixing, benchmark
decontamination, licence scanning, WARC archives, near-duplicates, language
model scores, packed token files, byte-level tokens, fill-in-the-middle texts
and whitened embeddings. ``queries`` applies them to the landed
corpus tables.
"""
