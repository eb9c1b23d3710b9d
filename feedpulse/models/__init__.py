"""Predictive and statistical models fitted on the source tables."""
