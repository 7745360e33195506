"""Preparing text, page and vector tables as language-model training data."""
