"""Batch jobs. Each takes its inputs and an output directory, writes its results and returns them."""
