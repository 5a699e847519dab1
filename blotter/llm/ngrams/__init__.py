"""N-gram language model with counts computed in Spark, stored as sorted hash arrays and memory-mapped for scoring."""
