"""Operators that prepare documents, web pages and chats for training language models."""
