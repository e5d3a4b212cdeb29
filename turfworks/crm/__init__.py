"""Flat CRM tables derived from the nested exports and shared by the territory jobs."""
