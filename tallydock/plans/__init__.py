"""Whole jobs. Each takes a session and the input ``tables``, and returns its result.

A job that writes takes a ``lake``. Without one it is a trial run on a new, temporary lake.
"""
