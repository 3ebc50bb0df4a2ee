"""Reports on labelled readings: anomalies by building and time, costs and recommendations."""
