"""Renumber each district's territories as a gapless sequence prefixed with the district code."""
