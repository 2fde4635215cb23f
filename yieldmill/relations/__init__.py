"""Relationships between codes: substitution chains, code families and histories spliced across mergers."""
