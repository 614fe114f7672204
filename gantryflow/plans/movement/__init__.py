"""Vehicle movement through the network: sightings, hops, trips and links."""
