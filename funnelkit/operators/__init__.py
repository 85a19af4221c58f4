"""DataFrame-to-DataFrame operators. Each takes and returns DataFrames and adds only lazy plan nodes."""
