"""DataFrame transformations, from generic row filters to cleaning, linking and feature engineering rules."""
