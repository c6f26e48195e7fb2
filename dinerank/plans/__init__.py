"""Jobs over a folder of stored tables: each reads the tables and returns a DataFrame."""
