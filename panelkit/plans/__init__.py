"""Jobs composed from the operators; each takes (spark, base_dir) and returns a DataFrame."""
