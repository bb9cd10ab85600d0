"""Operators for preparing training corpora for language models: token files,
quality rules, near-duplicate removal, vector search, license scans, toxicity
scores, page text extraction, source mixing, sharding and sequence packing."""
