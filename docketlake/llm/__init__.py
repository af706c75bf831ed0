"""Preparation of text corpora for language-model training: sharding, deduplication,
decontamination, quality filtering, text extraction, token counts, token files and
sequence packing. Every operator takes and returns DataFrames."""
