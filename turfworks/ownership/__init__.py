"""Assign location owners based on zip code, vertical and territory reps."""
