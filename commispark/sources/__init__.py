"""Readers: typed history tables, raw text extracts, workbooks and month panels."""
