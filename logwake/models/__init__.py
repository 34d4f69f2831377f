"""Models trained on log data: traffic forecasting, user segmentation, bot detection and anomaly detection."""
