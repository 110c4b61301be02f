"""Preparing text for language-model training: duplicates, languages, quality, mixing, tokens."""
