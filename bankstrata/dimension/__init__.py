"""Loads, integrity checks and views for the SCD Type 2 customer dimension."""
