"""Structured Streaming jobs; each also has a batch form over the same operators."""
