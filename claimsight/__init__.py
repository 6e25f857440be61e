"""Member-year claims features, outcome labels and boosted-tree models on Apache Spark."""
