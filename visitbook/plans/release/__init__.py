"""Build a release by selecting the rows and columns for the open and restricted tiers."""
