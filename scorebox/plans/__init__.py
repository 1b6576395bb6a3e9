"""End-to-end jobs composed from the steps in the other packages."""
