"""Composed jobs: layer builds, upserts, bucketed gold and the daily increment."""
