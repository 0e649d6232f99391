"""Readers of the raw tables (declared schemas) and of JDBC and CSV sources."""
