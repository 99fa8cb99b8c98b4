"""Activity log models: recommendation, propensity, segmentation, forecasting and anomalies."""
