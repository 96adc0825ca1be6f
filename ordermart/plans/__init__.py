"""The order models: silver, the gold marts and the reports built on them."""
