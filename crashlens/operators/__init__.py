"""Reusable DataFrame operators: rankings, join counting, merges and graph components."""
