"""Readers and writers for input tables, CSV exports, lakehouse layers and batched tables."""
