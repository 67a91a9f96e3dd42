"""The refresh pipeline, which loads the three exports into the six stored tables, and its data quality checks."""
