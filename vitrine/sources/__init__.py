"""Readers and writers for the catalog, the image store, splits, runs and models."""
