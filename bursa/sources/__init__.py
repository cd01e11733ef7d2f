"""Readers and writers of the landed tables and the stores the jobs keep."""
