"""Analytics over music-listening logs on Spark."""
