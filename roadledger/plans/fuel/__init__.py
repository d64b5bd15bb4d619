"""Fuel fills: mileage, cost and suspicious transactions."""
