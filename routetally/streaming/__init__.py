"""Structured Streaming jobs and utilities for replaying a stored feed through them."""
