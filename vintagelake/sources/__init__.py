"""Readers for warehouse tables, landed responses and the series catalog."""
