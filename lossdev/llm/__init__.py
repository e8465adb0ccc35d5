"""Preparation of training text: quality rules, near-duplicate removal, secret and
licence scans, tokenizing, language-model scoring, packing and sharding.

Nothing else in the library imports this subpackage.
"""
