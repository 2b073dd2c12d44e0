"""Readers of the raw zone: landed flight records, offer pages, code lists and HTML."""
