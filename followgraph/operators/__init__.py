"""DataFrame-in, DataFrame-out operators over edges, counts and traversal state."""
