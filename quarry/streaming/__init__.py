"""Structured Streaming jobs that land order lines and keep models current."""
