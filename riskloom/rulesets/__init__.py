"""Packaged rulesets."""
