"""DataFrame transformations for flags, account features, graphs and metrics."""
