"""Inputs: landed records, lookup tables, export files and databases."""
