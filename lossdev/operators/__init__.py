"""DataFrame-in, DataFrame-out operators of the reserving work."""
