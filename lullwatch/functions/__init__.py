"""Column expressions for timestamps, payloads, alerts and webhook calls."""
