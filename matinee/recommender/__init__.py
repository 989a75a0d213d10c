"""Matrix factorization model, its training and evaluation, and model-free recommenders."""
