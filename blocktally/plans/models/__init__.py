"""Models trained on deliveries: organisation attribution, forecasting and segmentation."""
