"""Models trained on order history: lapse risk, forecasting, segmentation and recommendations."""
