"""Flow, speed and congestion metrics over sliding and tumbling windows."""
