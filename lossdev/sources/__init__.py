"""Readers and writers of tables, with the declared schemas of the extract."""
