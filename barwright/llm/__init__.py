"""Operators that prepare text corpora for training language models.

This package uses the core library's session helpers; the core library never imports this package.
"""
