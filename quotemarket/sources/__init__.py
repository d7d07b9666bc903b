"""Readers, writers and stores for datasets, reports and predictions."""
