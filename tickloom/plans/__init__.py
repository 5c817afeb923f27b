"""Batch jobs that read folders, apply operators and publish the results."""
