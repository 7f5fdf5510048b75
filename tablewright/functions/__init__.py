"""Column -> Column helpers: text folds, dates and exact money arithmetic."""
