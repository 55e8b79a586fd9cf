"""Customer and logistics analytics: cohorts, flows, sketches and predictions."""
