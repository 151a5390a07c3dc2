"""Readers for tables, folders, ZIP archives and the four road file formats."""
