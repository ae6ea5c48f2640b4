"""Distributed execution utilities: shared storage, size checks, skew-resistant ordering and numeric passes."""
