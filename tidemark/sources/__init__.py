"""Readers that turn raw exports into the long observations layout."""
