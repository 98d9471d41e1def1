"""DataFrame-in, DataFrame-out metric operators."""
