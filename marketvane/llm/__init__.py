"""Prepare text as training data for language models: filtering, deduplication and tokenization.

Operators take a DataFrame and return it with additional columns. Input columns pass through unless
an output column of the same name replaces them. Nothing else in the library needs this package.
"""
