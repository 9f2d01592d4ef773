"""Jobs over named input tables: each function takes (spark, data_dir) and returns a DataFrame."""
