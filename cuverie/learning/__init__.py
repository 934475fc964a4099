"""Models trained on the catalogue to impute missing values and maintain its rules."""
