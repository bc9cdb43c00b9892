"""Inputs and outputs: declared schemas, raw tables, CSV exports and stored tables."""
