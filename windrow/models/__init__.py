"""Models trained on logs and text, using Spark ML or joins and aggregations."""
