"""Data sources: tables, web pages, archived files and JSON messages."""
