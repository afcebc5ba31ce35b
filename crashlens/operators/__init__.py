"""Reusable DataFrame operators: deterministic ranking, pair counting across tables, connected components."""
