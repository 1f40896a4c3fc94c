"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, mix, format and shard."""
