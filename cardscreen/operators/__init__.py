"""DataFrame operators of profiling, lookup maintenance, rules and scoring."""
