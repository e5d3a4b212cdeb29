"""Enqueue, process and report on owner changes."""
