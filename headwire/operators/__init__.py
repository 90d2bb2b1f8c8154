"""DataFrame transforms of the event feed; each takes and returns DataFrames."""
