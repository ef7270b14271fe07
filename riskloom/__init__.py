"""Credit-risk features, models and scoring as Spark jobs."""
