"""Structured Streaming forms of the realtime jobs."""
