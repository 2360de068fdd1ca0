"""Rating, prediction and other models fitted to the stored tables."""
