"""Token encoding, counting and packing."""
