"""DataFrame -> DataFrame building blocks: cleaning, dedup, unions, zone joins, checks."""
