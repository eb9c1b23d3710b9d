"""Typed readers for tables, raw exports and SQL databases."""
