"""Structured Streaming jobs over landed raw reading batches and the run log."""
