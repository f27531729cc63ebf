"""Multi-step pipelines that compose operators and persist or publish the results."""
