"""ML jobs on the loaded table: returns, segments, recommendations, demand and anomalies."""
