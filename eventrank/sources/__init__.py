"""Readers: warehouse tables, export text, zip archives, JSON records, index pages, code lookup."""
