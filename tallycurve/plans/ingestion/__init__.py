"""Ingest raw downloads into typed tables and quarantine invalid data."""
