"""Composed jobs: the book wiring and one job per query."""
