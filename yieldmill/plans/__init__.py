"""Utilities for scalable query plans: lineage truncation, hot-key detection and size-aware joins."""
