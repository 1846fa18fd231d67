"""Reports on routes and the route feed, implemented as DataFrame transformations."""
