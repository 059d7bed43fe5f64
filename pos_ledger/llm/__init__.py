"""Operators that prepare training text for language models.

Each module holds one operator with its own DataFrame interface;
``jobs`` applies them to whole tables.
"""
