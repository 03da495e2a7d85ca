"""Readers: folders of delimited files, archived deliveries and the stored catalogue."""
