"""DataFrame-in, DataFrame-out operators of the analytics engine."""
