"""DataFrame-to-DataFrame transformations. Each handles any number of runs at once."""
