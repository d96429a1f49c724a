"""Exploratory queries on the case table: filters, drill-downs, rankings and maps."""
