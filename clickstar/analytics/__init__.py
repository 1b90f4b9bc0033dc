"""Analytics reports on the star schema. Visitors are identified by exact IP address match."""
