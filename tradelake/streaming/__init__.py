"""Structured Streaming form of the flow: incremental bronze, silver and gold refreshes."""
