"""Jobs on used-car listings."""
