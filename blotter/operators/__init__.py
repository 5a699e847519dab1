"""General DataFrame operators that Spark lacks: ranking, spatial joins and graph traversal."""
