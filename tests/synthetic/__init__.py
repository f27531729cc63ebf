"""Synthetic input tables for tests, with configurable size and known patterns."""
