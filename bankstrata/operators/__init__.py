"""Reusable DataFrame operators, all of which tolerate heavily skewed keys."""
