"""Reusable DataFrame operators: current ratings, top-n, prefix joins, blocked scoring."""
