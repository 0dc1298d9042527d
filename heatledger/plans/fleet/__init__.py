"""Reports on lots, products and autoclaves."""
