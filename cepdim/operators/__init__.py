"""Single relational steps.  Each takes DataFrames and returns a lazy DataFrame."""
