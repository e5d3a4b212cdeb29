"""Restartable streaming queries that stop once all available input is processed."""
