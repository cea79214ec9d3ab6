"""Distributed training. Rows stay on the executors; only weights and fixed-size aggregates are transferred."""
