"""Multi-step pipelines that create and maintain stored tables."""
