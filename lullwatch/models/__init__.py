"""Models trained on historical records: thresholds, clock drift, cadence, risk and volume."""
