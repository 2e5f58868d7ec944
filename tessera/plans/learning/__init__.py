"""Age-band prediction, film recommendations and rental forecasts."""
