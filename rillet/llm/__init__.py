"""Operators for preparing language-model training corpora: filtering, deduplication, mixing and output."""
