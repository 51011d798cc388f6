"""Keeping a comparison current while replica rows keep arriving."""
