"""City sensor analytics on Spark: turns polled feed pages into cleaned means, daily profile clusters and maps."""
