"""Models fitted on the permit and address tables."""
