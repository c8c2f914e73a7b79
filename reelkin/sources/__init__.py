"""Readers for the typed tables and for text exports of ratings and catalogues."""
