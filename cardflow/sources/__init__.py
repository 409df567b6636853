"""Inputs: the feed's tables, CSV files and lines, and topics."""
