"""Reusable DataFrame operators: claims, monthly counts, demographics, labels, the feature matrix, keyed merges, rankings and model preparation."""
