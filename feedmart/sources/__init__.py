"""Readers and writers at the edges: input tables, NDJSON, landed lines, the listing API."""
