"""Operators that prepare text, page and vector collections for training language models."""
