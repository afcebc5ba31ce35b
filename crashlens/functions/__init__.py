"""Reusable column expressions: known values, integer readings, damage levels, text normal form, UTC calendar."""
