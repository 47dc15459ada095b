"""Reports and analyses. Each takes DataFrames and returns a DataFrame, and writes nothing unless given a path."""
