"""Structured Streaming jobs over landing folders of raw experiment rows and servicing events."""
