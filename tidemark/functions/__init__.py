"""Scalar column functions: text clean-up, value checks, casts and returns."""
