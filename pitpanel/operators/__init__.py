"""DataFrame-in, DataFrame-out operators of the valuation pipeline."""
