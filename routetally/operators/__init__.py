"""Domain-independent DataFrame operators: counts, ranks, joins, spans and graphs."""
