"""Gold layer: totals and ratios per month and ministry, and the monthly views built on them."""
