"""Jobs over the clinical tables: each reads tables under a folder and returns a DataFrame."""
