"""Batch operators from trip, zone, base and page tables to report tables."""
