"""Models trained on order history. Each is fitted on data before a cutoff and evaluated on the period after it."""
