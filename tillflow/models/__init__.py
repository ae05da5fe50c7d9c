"""Models trained on the silver layers: segmentation, propensity scoring, recommendations and forecasts."""
