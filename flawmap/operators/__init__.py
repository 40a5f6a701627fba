"""DataFrame-to-DataFrame transformations. They never write tables or read the system clock."""
