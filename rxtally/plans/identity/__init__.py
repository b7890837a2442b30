"""Record linkage for cases exact matching misses: name variants, wrong dates and split records."""
