"""Incremental updates to stored tables for late-arriving and revised counts."""
