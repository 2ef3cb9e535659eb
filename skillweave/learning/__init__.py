"""Models trained on the catalogue and the profiles that use it."""
