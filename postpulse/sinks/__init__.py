"""Sinks for leaderboards, line feeds and archives."""
