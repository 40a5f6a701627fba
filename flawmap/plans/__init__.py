"""Jobs that combine operators and commit their results to the warehouse."""
