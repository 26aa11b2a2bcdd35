"""The jobs: staging, dimensions, facts, data rules, features, validation, models and scoring."""
