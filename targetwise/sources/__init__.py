"""Readers and writers of the snapshot tables."""
