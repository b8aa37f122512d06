"""Continuous geocoding of arriving customer rows."""
