"""Statistical models of ratings, schedules and volumes, fitted with Spark aggregations."""
