"""Models trained on warehouse data: segmentation, recommendations, risk scoring, forecasting and anomaly detection."""
