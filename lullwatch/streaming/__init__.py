"""Structured Streaming jobs: detectors, loaders, the forwarder and supporting jobs."""
