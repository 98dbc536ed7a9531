"""DataFrame transformations. Each processes all races and drivers at once and writes no output of its own."""
