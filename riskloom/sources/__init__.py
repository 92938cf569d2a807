"""Readers for the stored tables, the raw message topic and JSON-lines inputs."""
