"""Readers that parse landed files of each layout into records of string cells."""
