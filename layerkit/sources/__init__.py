"""Readers and writers for each layer."""
