"""DataFrame-to-DataFrame transformations that neither read nor write user data."""
