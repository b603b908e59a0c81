"""Feature engineering steps, fitted with aggregations and applied with joins and expressions."""
