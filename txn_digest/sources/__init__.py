"""Readers and writers: landed tables, export files and their decoders, and
snapshot tables."""
