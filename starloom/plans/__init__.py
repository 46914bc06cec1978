"""Procedures that modify a stored warehouse. Each publishes its changes in a single commit."""
