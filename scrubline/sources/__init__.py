"""Readers: the message topic, landed JSON files and the output table."""
