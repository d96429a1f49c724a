"""The three published tables and the refresh job that produces them."""
