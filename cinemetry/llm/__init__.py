"""Preparing text, chats and vectors for language-model training.

Operators take DataFrames and column names; ``queries`` applies them to the
tables of a folder.
"""
