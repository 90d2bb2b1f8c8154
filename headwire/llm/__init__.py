"""Preparing text for language-model training: cleaning, deduplicating, scoring and mixing documents."""
