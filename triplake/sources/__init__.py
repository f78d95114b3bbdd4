"""Readers for the data directory, landing zone, CSV lines, JSON files and external tables."""
