"""Readers: the corpus tables, edge-list text files, job arguments and snapshot tables."""
