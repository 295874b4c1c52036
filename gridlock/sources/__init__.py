"""Readers for the incident tables and writers for stored results."""
