"""Operators that clean, filter and encode text corpora for language-model training."""
