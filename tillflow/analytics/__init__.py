"""DataFrame transformations that compute business metrics from typed events, payments and orders."""
