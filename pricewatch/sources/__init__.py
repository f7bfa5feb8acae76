"""Readers for the input tables and parsers for the raw formats they carry."""
