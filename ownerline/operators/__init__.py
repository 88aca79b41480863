"""DataFrame transformations. None publish output; iterative ones write intermediate tables to the scratch folder."""
