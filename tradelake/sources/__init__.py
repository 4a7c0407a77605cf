"""Readers of the landing feeds and the lakehouse layout the flow writes into."""
