"""Shared operator utilities: array and column helpers, tiled comparisons, connected components and tokenizers."""
