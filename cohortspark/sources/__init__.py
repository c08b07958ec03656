"""Source table readers, site extraction and result storage."""
