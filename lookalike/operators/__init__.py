"""DataFrame-to-DataFrame operators: features, joins, models, metrics, search."""
