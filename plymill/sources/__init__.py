"""Readers and writers for input tables, CSV files, the layered warehouse and relational databases."""
