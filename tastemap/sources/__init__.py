"""Readers and decoders for saved search responses, review pages and stored tables."""
