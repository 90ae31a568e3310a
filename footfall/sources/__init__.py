"""Input sources: stored tables, text files and streaming feeds."""
