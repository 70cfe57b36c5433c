"""Jobs over a store folder: each loads the tables it reads, runs one operation and returns a DataFrame."""
