"""Schema-agnostic DataFrame operators: filters, joins, keyed loads, quality checks, responses."""
