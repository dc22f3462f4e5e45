"""Readers and writers of the raw inputs and the layer tables."""
