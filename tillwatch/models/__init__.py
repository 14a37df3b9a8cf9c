"""Transaction models: fraud scoring, user segmentation, anomaly detection and volume forecasting."""
