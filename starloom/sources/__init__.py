"""Reading and writing tables, the raw JSON lake, the control log and the catalog."""
