"""Loading, validating and cleaning the readings archive."""
