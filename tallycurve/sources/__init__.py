"""Readers and writers: feeds, raw downloads, published CSV folders and stored tables."""
