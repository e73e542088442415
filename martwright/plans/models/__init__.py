"""Models trained on the logs: segmentation, forecasting, recommendations and scoring."""
