"""DataFrame -> DataFrame jobs. Each takes the input tables as DataFrames and returns a lazy plan."""
