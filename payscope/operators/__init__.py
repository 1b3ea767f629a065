"""Relational operators over transaction, score and card tables."""
