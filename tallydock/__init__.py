"""Tallydock: load data feeds into a data lake, then reconcile and publish them with Spark."""

__version__ = "0.2.0"
