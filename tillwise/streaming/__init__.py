"""Structured Streaming jobs that update tables as receipt lines and restaurant orders arrive."""
