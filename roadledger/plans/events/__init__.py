"""Processing of JSON events from the GPS and telemetry topics."""
