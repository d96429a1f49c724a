"""Growth metrics and curve similarity."""
