"""Build the four dashboard reports from the silver table and publish them."""
