"""Jobs of the warehouse layers and the reports built on them."""
