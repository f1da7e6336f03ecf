"""Query plans: the recommendation, feature, text, evaluation and pipeline jobs."""
