"""Preprocessing of text, chats, web pages and embeddings into training data for language models."""
