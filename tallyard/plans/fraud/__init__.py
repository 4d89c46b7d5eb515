"""Card fraud detection: exploratory analysis, resampling and modelling of imbalanced data."""
