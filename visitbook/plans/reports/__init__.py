"""Reports for the sites and the study team, built from the inventory."""
