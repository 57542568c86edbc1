"""Models trained on the filings for forecasting, segmentation and identifying audit candidates."""
