"""Traffic volumes and speeds by location and time."""
