"""Operators that prepare text, embedding and page collections for model training."""
