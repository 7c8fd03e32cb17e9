"""Readers and writers for input datasets, landing folders and catalog tables."""
