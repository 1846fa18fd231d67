"""Airport popularity from airline routes: batch and streaming counts and rankings on Spark."""

__version__ = "0.1.0"
