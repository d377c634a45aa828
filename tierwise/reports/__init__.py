"""DataFrame transformations that report on deliveries, change feeds, customer history and revenue."""
