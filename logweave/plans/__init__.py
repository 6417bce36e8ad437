"""Whole jobs: read the landing tables, run the operators, write the reports."""
