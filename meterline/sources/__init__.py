"""Readers of the delivery tables and the stored fact table."""
