"""Maintenance of the manually curated industry mapping: name variants, suggestions and sectors."""
