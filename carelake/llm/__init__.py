"""Preparation of language-model training data: filters, scans, near copies, encoding and formatting."""
