"""Cleaning, scanning and mixing of text corpora for training language models."""
