"""Operators that turn crawled pages, documents and chat logs into training data.

This subpackage uses the library's shared helpers; the rest of the library does not depend on it.
"""
