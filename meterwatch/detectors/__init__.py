"""Isolation forest, local outlier factor and robust covariance, and their majority vote."""
