"""Models trained on feeds: click prediction, segmentation, recommendations, anomaly detection."""
