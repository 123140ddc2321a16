"""Readers and writers of tables, CSV folders and the warehouse."""
