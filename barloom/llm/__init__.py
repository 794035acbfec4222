"""Text preprocessing for LLM training: filtering, deduplication, scanning, scoring, tokenization and sharding.

Nothing else in barloom depends on this package. See README.md in this directory for a description of the operators.
"""
