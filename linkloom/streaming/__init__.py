"""Streaming jobs that keep tables and the index up to date as rows arrive."""
