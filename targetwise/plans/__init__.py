"""Composite plans: training sets and the per-category training run."""
