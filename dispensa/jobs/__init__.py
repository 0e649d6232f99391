"""Jobs over one folder of raw tables: read, compute and, where needed, write."""
