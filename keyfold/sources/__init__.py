"""Readers: line tables, parse rules with rejection reasons, JSON lines, catalog and JDBC tables."""
