"""Readers for message topics, CDC envelopes, app logs, stored tables and databases."""
