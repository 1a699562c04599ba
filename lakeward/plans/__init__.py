"""Runnable jobs of (spark, root, **params) composed from the operators."""
