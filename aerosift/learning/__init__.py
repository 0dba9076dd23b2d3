"""Lightweight models for data repair, fitted using grouped counts and sums.

The sums are integers or decimals, so training is deterministic regardless of row order or
partitioning. Each model is evaluated against a simple baseline.
"""
