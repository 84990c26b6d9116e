"""Typed readers, validation and curation of the raw tables."""
