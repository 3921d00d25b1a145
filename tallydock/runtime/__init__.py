"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""
