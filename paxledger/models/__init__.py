"""Models trained on booking data for forecasting, scoring, segmentation and recommendations."""
