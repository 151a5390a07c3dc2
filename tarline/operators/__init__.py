"""DataFrame transformations. Countries are always handled as a column rather than in a loop."""
