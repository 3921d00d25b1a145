"""Brute-force reference implementation of the load jobs, reading one file at a time, line by line, in plain Python.

It shares no code with the library and provides the expected results for Spark jobs whose output
cannot be expressed in SQL.
"""
