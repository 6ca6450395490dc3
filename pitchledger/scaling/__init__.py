"""Skew-resistant window, join and graph operations.

These utilities are domain-independent. They affect only how work is distributed, never the result.
"""
