"""Statistical models of the stored records, each fitted on counts aggregated in Spark."""
