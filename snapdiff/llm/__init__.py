"""Preparation of text, pages and conversations for training language models."""
