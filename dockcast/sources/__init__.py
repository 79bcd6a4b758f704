"""Readers for each input format, and the output tables that jobs publish to."""
