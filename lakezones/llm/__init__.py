"""Operators for preparing language-model training data from whole document tables."""
