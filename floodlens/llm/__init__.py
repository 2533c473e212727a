"""Preparing text for language-model training: filters, near-duplicates, redaction and token output."""
