"""Validate a CRM migration by reconciling JSON records between the source and target systems."""
