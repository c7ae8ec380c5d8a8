"""LLM training data preparation: scoring, filtering, deduplication, mixing, packing and archiving.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the library depends on it.
"""
