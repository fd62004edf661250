"""Readers for stored tables, streaming feeds, JSON messages and text archives."""
