"""Reusable DataFrame -> DataFrame operators (merging, scaling, windows, ranking, metrics)."""
