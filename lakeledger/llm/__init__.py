"""Preparing text and vectors for training language models: filtering, de-duplication, mixing, search and scoring."""
