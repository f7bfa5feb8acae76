"""Preparing text corpora for language-model training: sharding, duplicate and
repeat removal, benchmark decontamination, tokenization, WARC archives,
language and quality scoring, and vector search."""
