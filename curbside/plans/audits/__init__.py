"""Audit jobs that check for missing, duplicated or altered data."""
