"""Sinks: CSV output and the two table types that streaming jobs maintain."""
