"""Pipeline health monitoring for the Kafka topic, its consumers and the warehouse tables."""
