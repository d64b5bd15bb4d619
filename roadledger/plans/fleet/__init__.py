"""Fleet data: vehicle registry, saved state, maintenance and landed files."""
