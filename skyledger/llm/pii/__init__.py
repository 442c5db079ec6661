"""Detect and redact PII: rules generate candidate spans, boosted trees score them, and thresholds filter them."""
