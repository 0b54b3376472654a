"""Points of interest (POIs) and store proximity features based on POIs and competitors."""
