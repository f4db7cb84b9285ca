"""Models fitted to the logs: ratings, predictions, clusters, confidence intervals and topics."""
