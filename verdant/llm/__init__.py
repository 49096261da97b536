"""Operators that prepare text, urls and vectors for training language models."""
