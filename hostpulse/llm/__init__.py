"""Preparing text corpora for language-model training: deduplication, source
mixing, filtering, tokenising and archiving, as Spark jobs over whole tables."""
