"""Vehicle movement analytics: tracks, trips, stops and the lane network."""
