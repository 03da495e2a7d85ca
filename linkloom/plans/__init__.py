"""Business logic for the catalogue: transformations of source tables that return results without publishing them."""
