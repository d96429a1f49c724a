"""Tables for the case dashboard and the testing dashboard."""
