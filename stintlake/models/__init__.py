"""MLlib models. Each is trained on the cluster, saved with everything needed for scoring, and can be reloaded."""
