"""Table operators: validation, lookups, joins, aggregations, top-k, edit feed."""
