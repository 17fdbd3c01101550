"""Models trained on sales data: forecasting, segmentation, recommendation and genre imputation."""
