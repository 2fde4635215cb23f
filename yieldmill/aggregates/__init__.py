"""Totals, two-stage aggregates and sketches over whole tables."""
