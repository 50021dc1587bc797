"""The booking models: staged airports and segments, enriched segments, and the summary per origin country."""
