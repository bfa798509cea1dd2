"""Readers and writers for stored tables, delivered files, staging and scratch space."""
