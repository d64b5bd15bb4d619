"""Driver-to-vehicle assignments, with their validity periods and daily rates."""
