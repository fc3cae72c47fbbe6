"""Relational building blocks of the discovery stages."""
