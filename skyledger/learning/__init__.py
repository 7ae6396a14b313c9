"""Models trained on historical data: forecast correction, daily cycles, climates and anomalies."""
