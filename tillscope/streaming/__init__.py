"""Structured Streaming jobs over the live order log."""
