"""Batch jobs that read and write a data lake: feature builds, training and predictions."""
