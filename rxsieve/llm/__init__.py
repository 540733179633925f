"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

The rest of the library does not depend on this package.
"""
