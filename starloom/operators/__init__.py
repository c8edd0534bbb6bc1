"""DataFrame -> DataFrame operators: cleansing, windows, keys, joins, aggregates, checks."""
