"""Preparing text for language-model training: counting, cleaning, deduplicating and mixing documents.

Nothing else in the library imports this subpackage.
"""
