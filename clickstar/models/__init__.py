"""Models trained on the star schema: recommendations, cart propensity, segments and forecasts."""
