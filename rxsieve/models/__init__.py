"""Statistical models that are trained on claims and used to score them."""
