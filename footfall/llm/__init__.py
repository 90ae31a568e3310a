"""Prepare text corpora for LLM training: filtering, deduplication, mixing and tokenization."""
