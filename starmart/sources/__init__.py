"""Reading the raw zone, writing and merging tables, exports and the catalog."""
