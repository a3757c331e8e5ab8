"""Models fitted to the transactions: fraud scores, peer groups, anomalies and forecasts."""
