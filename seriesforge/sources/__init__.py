"""Readers for landed tables, and parsers that convert their JSON and CSV payloads to typed rows."""
