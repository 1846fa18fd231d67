"""Column expressions for text cleaning, CSV parsing, route fields and time windows."""
