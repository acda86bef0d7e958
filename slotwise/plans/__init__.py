"""Physical layout and publication of written tables."""
