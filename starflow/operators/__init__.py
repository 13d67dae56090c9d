"""Relational building blocks: member extraction, surrogate keys and upserts."""
