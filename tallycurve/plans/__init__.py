"""The jobs, one package per topic.

In each package, ``queries`` holds the entry points, which take a session and a data folder. The
other modules hold the work itself as functions on DataFrames, and ``sql`` states the same results
in plain SQL for the tests.
"""
