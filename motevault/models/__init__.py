"""Fit and apply statistical models of sensor readings."""
