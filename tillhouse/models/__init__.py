"""Models trained on warehouse data: outcome prediction, buyer segmentation, recommendations and traffic forecasting."""
