"""Streaming jobs. Each reads an input table as a file stream and incrementally updates its output tables.

By default a job processes all available data, stops, and returns its table. When rerun with the same
`output_dir`, it resumes from its checkpoint without losing or duplicating rows. Late data is included,
and results do not depend on arrival order or micro-batch boundaries.
"""
