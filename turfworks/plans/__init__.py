"""Query plan utilities for truncating lineage and controlling parallelism."""
