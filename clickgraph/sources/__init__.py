"""Readers for raw dumps and tables, and writers for the job outputs."""
