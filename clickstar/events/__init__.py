"""Parse raw messages into typed, validated and enriched events."""
