"""DataFrame-in, DataFrame-out operators: dedup, profiling, sampling, joins, graphs."""
