"""Readers for tables, archives and workbooks, and writers for reports and the history table."""
