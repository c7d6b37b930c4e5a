"""Batch jobs that chain operators and models and write datasets to an output folder."""
