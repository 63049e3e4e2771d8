"""Reports on readings, topics and the feed, implemented as DataFrame transformations."""
