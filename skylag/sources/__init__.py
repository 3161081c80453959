"""Readers and writers for feeds, landing files, CSV exports and warehouse tables."""
