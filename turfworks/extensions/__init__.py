"""Worked examples of the three extension points in :mod:`turfworks.operators.custom`."""
