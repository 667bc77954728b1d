"""Reusable DataFrame transformations.

They are designed for skewed logs in which one user, advertiser or id may account for a third of all rows: each one
aggregates before it shuffles, or splits a key by time bucket or salt, so that no task receives an unbounded group.
"""
