"""Composed jobs: the current state, summaries, quality checks, audits and reports."""
