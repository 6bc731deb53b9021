"""Preparation of text, chats and vectors for training language models."""
