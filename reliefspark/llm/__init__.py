"""Preparation of text corpora for language models: duplicate removal, quality
and toxicity filters, scoring, tokenising, packing and sharding."""
