"""Speeding and restricted zones."""
