"""Statistical models of cycles and machines."""
