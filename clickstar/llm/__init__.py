"""Operators that turn documents, web pages and chats into training data for language models."""
