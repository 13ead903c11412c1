"""Pure DataFrame transformations for the star schema: staging, dimensions, fact and mart."""
