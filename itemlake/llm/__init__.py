"""Operators that prepare text, pages, chats and embeddings for training
language models."""
