"""Store locations: coordinates, districts, geocoded addresses and map layers."""
