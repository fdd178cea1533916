"""Models fitted on the data: k-means, calibration, forecasting, gap filling and fault scoring."""
