"""Preparation of language-model training data, one operator per module."""
