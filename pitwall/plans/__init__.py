"""Reusable query patterns that stay parallel under heavy key skew.

They are domain-agnostic and composed of standard DataFrame operations.
"""
