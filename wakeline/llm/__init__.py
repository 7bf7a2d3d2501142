"""LLM training data preparation: filtering, near-duplicate removal, search, mixing and tokenization.

Each module implements one DataFrame-to-DataFrame operator. ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
