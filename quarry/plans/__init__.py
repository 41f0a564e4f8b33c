"""Whole jobs: read named tables from a data folder, compose operators, write and return results."""
