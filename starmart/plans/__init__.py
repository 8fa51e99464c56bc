"""Jobs: each reads the raw tables from a folder and returns its result table."""
