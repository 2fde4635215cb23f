"""Return-based models: classification, clustering, similarity search, estimation and anomaly detection."""
