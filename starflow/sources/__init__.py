"""Readers, writers and the gold table store."""
