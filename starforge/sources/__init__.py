"""Readers of landed feeds and the warehouse table store."""
